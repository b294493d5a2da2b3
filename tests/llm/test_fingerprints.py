import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tickweir.llm.fingerprints import BottomK, serialize_sketch

SKETCHER = BottomK()


def shingles(text):
    words = (text or "").split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def compare_sketches(spark, pairs):
    pairs_df = with_conflicting_columns(
        spark.createDataFrame(pairs, "a string, b string")
    )
    sketches_df = pairs_df.withColumns({name: SKETCHER.sketch(name) for name in "ab"})
    return sketches_df.select(
        SKETCHER.resemblance("a", "b"),
        SKETCHER.containment("a", "b"),
        SKETCHER.distinct_shingles("a"),
        serialize_sketch("a") == serialize_sketch("b"),
    ).collect()


def compute_exact_metrics(text_a, text_b):
    a, b = shingles(text_a), shingles(text_b)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a), a == b


def make_overlapping_pair(num_words, seed):
    shared_text = generate_text(num_words * (seed % 5), seed)
    return (
        f"{generate_text(num_words, 100 + seed)} {shared_text}",
        f"{shared_text} {generate_text(num_words, 200 + seed)}",
    )


def test_sketches_below_capacity_give_exact_metrics(spark):
    pairs = [make_overlapping_pair(20, seed) for seed in range(10)] + [
        ("a b", "a  b"),
        ("a b", "a b c"),
    ]
    assert compare_sketches(spark, pairs) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_full_sketches_are_unbiased_and_within_error_bounds(spark):
    pairs = [make_overlapping_pair(1000, seed) for seed in range(60)]
    estimated = np.array(compare_sketches(spark, pairs))
    exact = np.array([compute_exact_metrics(*pair) for pair in pairs])
    errors = np.column_stack(
        [estimated[:, :2] - exact[:, :2], estimated[:, 2] / exact[:, 2] - 1]
    )
    assert np.abs(errors.mean(axis=0)).max() < 0.03
    assert np.abs(errors).max() < 4 * SKETCHER.size**-0.5


def test_handles_null_blank_identical_and_long_texts(spark):
    long_text = generate_text(400_000)
    pairs = [(None, " "), ("", "word"), ("word", None)]
    pairs += [(long_text, long_text), (long_text, long_text[: len(long_text) // 2])]
    *results, half_overlap_result = compare_sketches(spark, pairs)
    assert results[:3] == [(1, 1, 0, True), (0, 1, 0, False), (0, 0, 1, False)]
    assert results[3] == (1, 1, pytest.approx(len(shingles(long_text)), rel=0.3), True)
    assert half_overlap_result[0] == pytest.approx(0.5, abs=0.15)
    assert compare_sketches(spark, [("word", long_text)])[0][1] is None
    assert compare_sketches(spark, []) == []


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text(3000).split()
    chunks = [" ".join(words[start : start + 504]) for start in range(0, 3000, 500)]
    rows = [(1, chunk) for chunk in chunks * 2] + [
        (None, " ".join(words)),
        (2, None),
        (1, ""),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "hash", SKETCHER.sketch("text")
    )
    merged = dict(SKETCHER.merge_groups(docs, ["doc_id"], "hash").collect())
    assert (
        merged[1] == merged[None]
        and len(merged[1]) == SKETCHER.size
        and merged[2] == []
    )

    pairwise_merge = F.aggregate(
        F.collect_list("hash"), F.array().cast("array<long>"), SKETCHER.merge
    )
    assert docs.filter("doc_id = 1").agg(pairwise_merge).first()[0] == merged[None]
