from collections import Counter
from itertools import cycle
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    sorted_tuples,
    generate_text,
    plan_uses_python,
    with_conflicting_columns,
)
from tickweir.llm import queries
from tickweir.llm.hash_order import HashOrder
from tickweir.llm.mixing import MixtureSettings, apply_mix_plan, plan_mix, word_count


def size_of(text):
    return len((text or "").encode().split())


def words_by_source(rows):
    word_counts = Counter()
    for row in rows:
        word_counts[row.source] += size_of(row.text)
    return word_counts


def compute_expected_targets(word_counts):
    sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        words_per_weight = (sum(word_counts.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * word_counts[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * word_counts[source]
            del weights[source]


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(1)
    sources = ["hot"] * 30 + ["b"] * 6 + ["", "Z", "é", "￿", "😀", None, None]
    rows = [
        (n, generate_text(rng.randrange(60), n), None, rng.choice(sources))
        for n in range(600)
    ]
    rows += [
        (None, "no\xa0id\x0b x", None, "b"),
        (700, None, None, "void"),
        (701, " ", None, "b"),
    ]
    return with_conflicting_columns(make_documents_df(spark, rows + rows[:20]))


def test_every_source_meets_its_target_exactly(docs):
    word_counts = words_by_source(docs.collect())
    targets = compute_expected_targets(word_counts)
    sampled_words = Counter()
    truncated_counts = Counter()
    plan_rows = plan_mix(docs).collect()
    assert sorted_tuples(row.doc for row in plan_rows) == sorted_tuples(docs.collect())
    for doc, size, source_size, target, num_sampled in plan_rows:
        assert (size, source_size) == (size_of(doc.text), word_counts[doc.source])
        assert target == pytest.approx(targets[doc.source])
        assert (
            num_sampled <= 3 * size
            and abs(num_sampled - size * target / max(source_size, 1)) <= size
        )
        sampled_words[doc.source] += num_sampled
        truncated_counts[doc.source] += num_sampled % max(size, 1) > 0
    assert sampled_words == {
        source: int(target + 0.5) for source, target in targets.items()
    }
    assert max(truncated_counts.values()) == 1
    assert sorted_tuples(
        plan_mix(docs.repartition(3, "text")).collect()
    ) == sorted_tuples(plan_rows)


def test_mix_matches_planned_word_counts_and_preserves_schema(docs):
    plan_df = plan_mix(
        docs, MixtureSettings({"hot": 1, None: 1, "absent": 9}, share=0.5, max_epochs=2)
    )
    mixed_df = apply_mix_plan(plan_df)
    word_counts = words_by_source(docs.collect())
    assert mixed_df.dtypes == docs.dtypes
    expected_hot_words = int(word_counts.total() / 2 + 0.5) - 2 * word_counts[None]
    assert words_by_source(mixed_df.collect()) == {
        None: 2 * word_counts[None],
        "hot": expected_hot_words,
    }


def test_long_text_is_truncated_after_last_sampled_word(spark):
    plan_df = plan_mix(
        make_documents_df(spark, [(1, " é\n b" * 200_000)]), MixtureSettings(share=1.25)
    )
    texts = sorted(row.text for row in apply_mix_plan(plan_df).collect())
    assert texts == [" é\n b" * 50_000, " é\n b" * 200_000]


def test_word_count_splits_on_ascii_whitespace_only(spark):
    rng = Random(2)
    characters = " \t\n\v\f\r\x1c\x85\xa0aé"
    texts = [None, *("".join(rng.choices(characters, k=n % 9)) for n in range(999))]
    counts = (
        make_documents_df(spark, enumerate(texts)).select(word_count("text")).collect()
    )
    assert [row[0] for row in counts] == list(map(size_of, texts))


def test_mixes_sample_table_without_python_operators(spark, sample_dir):
    mix_df = queries.source_mix(spark, sample_dir)
    assert not plan_uses_python(mix_df)
    total_words, sampled_words = mix_df.agg(F.sum("size"), F.sum("taken")).first()
    assert sampled_words == pytest.approx(total_words, abs=10)


def test_prefix_sums_match_window_sum_on_skewed_groups(spark):
    df = spark.range(20_000).withColumn("kind", F.when(F.col("id") % 10 == 0, "rare"))
    sums_df = HashOrder(df, F.col("kind"), F.xxhash64("id"), F.col("id")).prefix_sums()
    window_sum = F.sum("id").over(
        Window.partitionBy("kind").orderBy(F.xxhash64("id"))
    ) - F.col("id")
    assert sorted(sums_df.select("row.id", "before").collect()) == sorted(
        df["id", window_sum].collect()
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureSettings({"a": -1})
