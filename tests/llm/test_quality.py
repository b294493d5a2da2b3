import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from tickweir.llm import quality, queries

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed):
    return generate_text(40, seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def training(spark):
    docs_df = make_documents_df(
        spark,
        [
            (n, generate_text(40, n) if n % 2 else generate_low_quality_text(n))
            for n in range(80)
        ],
    )
    return docs_df, spark.createDataFrame(
        [(n, n % 2) for n in range(80)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return quality.train_quality_model(*training)


def test_holdout_recall_is_high_for_both_classes(spark, large_dir):
    labels_df = queries.read_corpus_table(spark, large_dir, "labels")
    rows = (
        queries.quality_scores(spark, large_dir)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.5)).all()
    )
    assert list(rows.held_out) == [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in rows.doc_id
    ]
    holdout = rows[rows.held_out].dropna()
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.97


def test_holdout_labels_do_not_leak_into_training(spark, work, training):
    docs_df, labels_df = training
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.write.parquet(f"{work}/true/labels.parquet")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{work}/flipped/labels.parquet"
    )
    baseline_model = queries.fit_quality(docs_df, f"{work}/true")
    flipped_model = queries.fit_quality(docs_df.repartition(3), f"{work}/flipped")
    assert np.array_equal(baseline_model.embeddings, flipped_model.embeddings)


def test_long_text_is_scored_without_truncation(model):
    good_text = generate_text(50, 1000) + " "
    long_text = good_text * (2 * quality.PART_SIZE // len(good_text))
    good_score, bad_suffix_score = model.scores(
        [long_text, long_text + (generate_low_quality_text(1000) + " ") * 40_000]
    )
    assert good_score > 0.5 > bad_suffix_score


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    good_text = generate_text(40, 1000)
    rows = [
        (1, None),
        (2, ""),
        (3, good_text),
        (3, good_text),
        (None, good_text),
        (4, generate_low_quality_text(1000)),
        (5, "😀"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    scores = [
        row[0] for row in docs_df.select(quality.quality_score(model, "text")).collect()
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1] and scores[2] == scores[3] == scores[4] > 0.5 > scores[5]
    )
    expected = [row for row, score in zip(docs_df.collect(), scores) if score >= 0.5]
    assert sorted_tuples(
        quality.filter_by_quality(docs_df, model).collect()
    ) == sorted_tuples(expected)
    assert quality.filter_by_quality(docs_df.limit(0), model).collect() == []


def test_sampling_respects_limits_and_merges_duplicates(spark):
    docs_df = make_documents_df(
        spark, [(n % 50, "x" * 10) for n in range(100)] + [(None, "a"), (50, None)]
    )
    label_rows = [(n, label) for n in (*range(51), None, 999) for label in (0, 1, None)]
    labels_df = spark.createDataFrame(label_rows, LABELS_SCHEMA)

    def sample(**limits):
        return quality._sample_examples(
            docs_df, labels_df, quality.QualitySettings(**limits)
        )

    assert len(sample()) == 51 and {row.label for row in sample()} == {0.5}
    assert len(sample(max_examples=7)) == 7
    assert sum(len(row.text) for row in sample(max_characters=205)) == 200


def test_empty_training_set_yields_neutral_scores(training):
    docs_df, labels_df = training
    model = quality.train_quality_model(docs_df.limit(0), labels_df)
    assert list(model.scores(["", "anything"])) == [0.5, 0.5]
