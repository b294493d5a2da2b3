"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages except the last preserve their input columns, including extra ones. Empty input produces
empty output. See each operator for its handling of nulls, ties and duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweir.llm import jaccard, mixing, packing, pii, quality, queries
from tickweir.llm.staging import limit_arrow_batches, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table."""
    limit_arrow_batches(spark)
    return quality.filter_by_quality(docs, queries.fit_quality(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    limit_arrow_batches(spark)
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilaritySettings(width=5, threshold=0.8)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped."""
    limit_arrow_batches(spark)
    return _recompute_n_chars(docs.withColumn("text", pii.redact_pii("text")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its word budget. Repeated documents keep their id."""
    return _recompute_n_chars(
        mixing.apply_mix_plan(mixing.plan_mix(docs, queries.SOURCE_MIX))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    limit_arrow_batches(spark)
    return packing.pack_pieces(
        queries.tokenize_documents(docs), queries.SEQUENCE_LENGTH
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
