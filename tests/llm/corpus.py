"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "before block count doc found group guess key label origin piece range rank row score set_no "
    "share size spans taken target total weight words"
).split()


def generate_text(
    num_words: int, seed: int = 0, syllables: str = "ka lo mi nu re sa ti vo"
) -> str:
    rng = Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples with optional lang and source."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(
        [(*row, row[1] and len(row[1]) or 0) for row in padded_rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = {
        name: F.lit(f"my {name}")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_cols | {"a.b": F.create_map(F.lit(1), F.lit(2))})


def sorted_tuples(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def plan_uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow", "ExistingRDD"))
