"""Full-table corpus queries with production settings, called as ``query(spark, data_dir)``."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir.llm import (
    jaccard,
    language,
    mixing,
    packing,
    pii,
    quality,
    tokens,
    warc,
    web_archive,
)
from tickweir.llm.neighbours import VectorIndex
from tickweir.llm.staging import limit_arrow_batches
from tickweir.sources.tables import table_path
from tickweir.workspace import new_scratch_path

NEAR_DUPLICATES = jaccard.SimilaritySettings(width=3, threshold=0.9)
SOURCE_MIX = mixing.MixtureSettings(weights=(5, 2, 1), share=1.0, max_epochs=3)

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0

NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20

# PII kinds detected by format alone, without a context keyword or a scheme.
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Limit the session's Arrow batch size and read the table ``name`` with an inferred schema."""
    limit_arrow_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def fit_quality(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality model on the ``labels`` table, holding out one third for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return quality.train_quality_model(docs, labels.filter(~_is_quality_holdout()))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into pieces. ``tokenizer_dir`` defaults to the TOKENIZER_DIR env var."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokens.tokenize_into_pieces(docs, path, SEQUENCE_LENGTH, END_OF_DOCUMENT)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = quality.quality_score(fit_quality(docs, data_dir), "text")
    scored = docs.select(
        "doc_id", _is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.DEFAULT_QUALITY_THRESHOLD).cast("int")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per base PII kind, a hash of those spans, and all spans."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(texts, ",")

    return docs.select("doc_id", pii.find_pii_spans("text").alias("found")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ],
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents and predict each language, marking low margins ``rejected``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    prediction = language.identify_language(
        language.train_language_model(docs.filter(~held_out)), "text"
    )
    return docs.select("doc_id", prediction.alias("guess")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("guess.nearest").alias("lang_pred"),
        F.col("guess.confidence").alias("score"),
        (F.col("guess.language") == language.UNDETERMINED).alias("rejected"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return VectorIndex(embeddings).search(queries, NUM_NEIGHBOURS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by the group's smallest id."""
    return jaccard.jaccard_groups(
        read_corpus_table(spark, data_dir, "documents"), NEAR_DUPLICATES
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = tokenize_documents(read_corpus_table(spark, data_dir, "documents"))
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(with_checksums, SEQUENCE_LENGTH)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive, then read back each record's metadata."""
    archive = web_archive.WebArchive(spark, new_scratch_path(spark, "web-archive"))
    archive.write_pages(read_corpus_table(spark, data_dir, "pages"), datetime.now(UTC))
    return archive.read().select(
        warc.get_header_field("head", web_archive.PAGE_ID_FIELD)
        .cast("long")
        .alias("page_id"),
        "payload_bytes",
        "payload_digest",
        warc.get_header_field("head", "WARC-Type").alias("record_type"),
        warc.get_header_field("head", web_archive.REFERS_TO_PAGE_FIELD)
        .cast("long")
        .alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mix."""
    plan = mixing.plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_MIX)
    return plan.select("doc.doc_id", "size", "source_size", "target", "taken")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, given ``of`` folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _is_quality_holdout() -> Column:
    return _in_fold(1, of=3)
