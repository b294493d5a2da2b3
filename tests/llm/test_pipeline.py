"""The email address in this module is synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tickweir.llm import queries
from tickweir.llm.staging import materialize


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "embeddings", "pages"):
        table_df = queries.read_corpus_table(spark, sample_dir, name)
        table_df.limit(0).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, work):
    good_rows = [(n, generate_text(200, n), "xx", "ab"[n < 10]) for n in range(60)]
    bad_rows = [
        (n, generate_text(200, n).replace(" ", "$$$ "), "xx", "a")
        for n in range(60, 90)
    ]
    edge_cases = [
        (100, good_rows[0][1]),
        (101, f"{good_rows[1][1]} more"),
        good_rows[2],
        (102, None),
        (103, ""),
    ]
    edge_cases += [
        (104, f"{generate_text(200, 104)} ann@example.org"),
        (None, generate_text(20_000, 105)),
    ]
    labels = [(row[0], int(row in good_rows)) for row in good_rows[10:] + bad_rows[10:]]
    spark.createDataFrame(labels, ["doc_id", "quality"]).write.parquet(
        f"{work}/labels.parquet"
    )

    input_df = docs_df = with_conflicting_columns(
        make_documents_df(spark, good_rows + bad_rows + edge_cases)
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, work), name)
        outputs[name] = docs_df.collect()

    def count_ids(name):
        return Counter(
            row.doc_id for row in outputs[name] if row.doc_id not in (102, 103)
        )

    assert count_ids("quality") == Counter([*range(60), 100, 101, 2, 104, None])
    assert (
        count_ids("near_duplicates")
        == count_ids("personal_data")
        == Counter([*range(60), 104, None])
    )
    redacted_rows = [
        row for row in outputs["personal_data"] if "<EMAIL>" in (row.text or "")
    ]
    assert [(row.doc_id, row.n_chars) for row in redacted_rows] == [
        (104, len(redacted_rows[0].text))
    ]
    assert max(count_ids("mixing").values()) > 1
    assert all(
        row.n_chars == len(row.text) and row.size == "my size"
        for row in outputs["mixing"]
    )
    assert Counter(
        row.doc_id for row in outputs["packing"] if row.piece == 0
    ) == count_ids("mixing")


def test_sample_corpus_packs_into_nearly_full_sequences(spark, sample_dir):
    lengths = (
        corpus_pipeline.run(spark, sample_dir)
        .groupBy("sequence_id")
        .sum("length")
        .toPandas()
    )
    assert lengths["sum(length)"].max() == 2048 and lengths["sum(length)"].mean() > 2000


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.personal_data,
        queries.document_languages,
        queries.nearest_neighbours,
        queries.near_duplicate_groups,
        queries.packed_pieces,
        queries.archived_pages,
        queries.source_mix,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
