"""Mix sources according to target weights, using only built-in Spark functions.

Each source gets a word budget and is repeated for as many full epochs as fit. For the final partial
epoch, its documents are sorted by hash, and a prefix sum of their sizes determines the cutoff.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.functions.columns import ColumnOrName
from tickweir.llm.hash_order import HashOrder
from tickweir.llm.staging import materialize
from tickweir.llm.texts import WHITESPACE_CHARS, text_or_empty
from tickweir.operators.slicing import Slices


@dataclass(frozen=True)
class MixtureSettings:
    """Source weights and size limits for a data mixture.

    ``weights`` maps each source to its weight; unlisted sources get 0. If it is a sequence, the
    weights are assigned cyclically to the sources in code point order, nulls last. The total budget
    is ``share`` times the corpus word count, split by weight. Each source is capped at
    ``max_epochs`` times its own word count, and the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def word_count(text: ColumnOrName) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(f"[^{WHITESPACE_CHARS}]+"))


def plan_mix(
    docs: DataFrame, mixture: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Compute how many words each row of ``docs`` (doc_id, text, source) contributes to the mix.

    Returns ``doc`` (the input row as a struct, to avoid column name collisions), ``size``,
    ``source_size``, the source's ``target``, and ``taken`` (words selected across all epochs).
    ``taken`` sums exactly to each source's rounded target, so one document per source may be
    truncated.

    Null sources and ids are treated as ordinary values, and duplicate rows count separately.
    Documents with no words contribute 0. Empty input returns an empty DataFrame. The result does
    not depend on the partitioning.
    """
    sort_key = F.xxhash64("doc_id", "text", F.lit(mixture.seed))
    order = HashOrder(docs, F.col("source"), sort_key, word_count("text"))
    sources = materialize(
        _with_weights(order.totals(), mixture.weights), "source-weights"
    )
    doc_size = F.col("weight")
    source_size = F.col("total")
    target = F.least(
        source_size * mixture.max_epochs,
        F.col("share") * _solve_words_per_weight(sources, mixture),
    )
    prefix_sums = order.prefix_sums(
        sources.select("group", "total", target.alias("target"))
    )

    budget = F.round("target").cast("long")
    epoch_size = F.greatest(source_size, F.lit(1))
    full_epochs = F.call_function("div", budget, epoch_size)
    partial_epoch_words = F.least(
        doc_size, F.greatest(F.lit(0), budget % epoch_size - F.col("before"))
    )
    return prefix_sums.select(
        F.col("row").alias("doc"),
        doc_size.alias("size"),
        source_size.alias("source_size"),
        "target",
        (full_epochs * doc_size + partial_epoch_words).alias("taken"),
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a ``plan_mix`` result to one row per document and epoch, with the original columns.

    If a budget ends mid-document, the final copy is truncated after the last selected word.
    """
    selected_words = F.col("taken")
    doc_size = F.col("size")
    remaining_words = F.col("words")
    copies = plan.filter(selected_words > 0).select(
        "doc",
        "size",
        F.explode(F.sequence(selected_words, F.lit(1), -doc_size)).alias("words"),
    )
    # Each segment is a word with its leading whitespace.
    segments = F.split(
        "doc.text",
        F.lit(f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])"),
        remaining_words.cast("int") + 1,
    )
    truncated_text = F.array_join(F.slice(segments, 1, remaining_words), "")
    text = F.when(remaining_words < doc_size, truncated_text).otherwise(
        F.col("doc.text")
    )
    return copies.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _with_weights(totals: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    """Add each source's weight as ``share``."""
    source = F.col("group.value")
    if isinstance(weights, Mapping):
        cases = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return totals.withColumn("share", F.coalesce(*cases, F.lit(0.0)))

    sources = materialize(
        totals.withColumns({"is_null": source.isNull(), "name": source}), "sources"
    )
    slices = Slices.of_staged(sources, [], ["is_null", "name"])
    weight_array = F.lit([float(weight) for weight in weights])
    source_weight = F.get(weight_array, (F.col("place") % len(weights)).cast("int"))
    return slices.with_sum_before(sources, F.lit(1), "place").withColumn(
        "share", source_weight
    )


def _solve_words_per_weight(sources: DataFrame, mixture: MixtureSettings) -> float:
    """Solve for the words per unit of weight at which the capped targets exhaust the budget.

    Each iteration either caps more sources or converges, and collects a single row regardless of
    the number of sources.
    """
    cap = F.col("total") * mixture.max_epochs
    weight = F.col("share")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        corpus_words, capped_words, uncapped_weight = sources.agg(
            F.sum("total"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        estimate = (
            (mixture.share * corpus_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = estimate
