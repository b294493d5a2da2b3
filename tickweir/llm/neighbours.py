"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Each vector is quantized to a learned binary code. A search retrieves all candidates within a
Hamming radius of the query code and reranks them by exact inner product. The radius is the smallest
that achieves the target recall, measured against brute force on a sample of the queries.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors do not
cause skew. A task searches one shard for one block and emits only the top k per query. Each pass
processes just enough blocks to saturate the cores, so shuffle disk usage does not grow with the
number of queries.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tickweir.llm.binary_codes import (
    SUBSTRING_BITS,
    MultiIndex,
    Quantizer,
    hamming_distance,
)
from tickweir.llm.staging import materialize, materialize_sequentially

log = logging.getLogger(__name__)

# Above this many (shard, block) pairs, a task processes several pairs sequentially.
_MAX_TASKS = 100_000

# Shards and blocks this small are not worth splitting for more parallelism.
_SMALL_ROWS = 4096


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a vector index.

    Codes have ``substrings`` times 16 bits and are trained on at most ``sample_rows`` vectors. The
    radius is calibrated to the target ``recall`` on at most ``calibration_queries`` queries. A task
    holds about ``shard_rows`` vectors and ``block_rows`` queries. The index is shuffled once per
    block, so blocks should be nearly as large as shards.
    """

    substrings: int = 4
    sample_rows: int = 10_000
    recall: float = 0.97
    calibration_queries: int = 200
    shard_rows: int = 65_536
    block_rows: int = 32_768
    seed: int = 0


class _Grid(NamedTuple):
    """Partitioning plan: each of the ``passes`` runs ``blocks`` query blocks on all ``shards``."""

    shards: int
    blocks: int
    passes: int

    @classmethod
    def plan(
        cls, n_rows: int, n_queries: int, cores: int, settings: IndexSettings
    ) -> "_Grid":
        shards = max(1, math.ceil(n_rows / settings.shard_rows))
        blocks = max(1, math.ceil(n_queries / settings.block_rows))
        # Splitting one side replicates the other, so split the larger side to use idle cores.
        while (
            shards * blocks < cores
            and max(n_rows / shards, n_queries / blocks) > _SMALL_ROWS
        ):
            if n_rows / shards >= n_queries / blocks:
                shards += 1
            else:
                blocks += 1
        passes = math.ceil(blocks / math.ceil(cores / shards))
        return cls(shards, math.ceil(blocks / passes), passes)


@dataclass(frozen=True)
class _SearchParams:
    """Parameters for a task's top-``k`` search within ``radius``, or over all rows if None."""

    quantizer: Quantizer
    k: int
    radius: int | None
    widen: bool

    def search(self, queries: pa.Table, shard: pa.Table) -> pa.Table:
        dim, n_bits = self.quantizer.rotation.shape
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["embedding"], dim)
        codes = _to_matrix(shard["code"], n_bits // SUBSTRING_BITS).astype(np.uint16)
        index = MultiIndex(codes)
        query_vectors = _to_matrix(queries["embedding"], dim)
        results = [(ids[:0], ids[:0], np.empty(0), np.empty(0, np.int32))]
        for query_id, query, code in zip(
            queries["vec_id"].to_numpy(),
            query_vectors,
            self.quantizer.query_codes(query_vectors),
        ):
            for candidates in self._candidates(index, code, len(ids)):
                candidates = candidates[ids[candidates] != query_id]
                if len(candidates) >= self.k:
                    break
            # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
            scores = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
            top_k = _top_k_indices(scores, ids[candidates], self.k)
            distances = hamming_distance(codes[candidates[top_k]], code)
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    scores[top_k],
                    distances,
                )
            )
        columns = [np.concatenate(chunks) for chunks in zip(*results)]
        return pa.table(columns, ["query_id", "vec_id", "score", "distance"])

    def _candidates(
        self, index: MultiIndex, code: np.ndarray, n_rows: int
    ) -> Iterator[np.ndarray]:
        """Yield candidate row indices, repeating with increasing radii if ``widen`` is set."""
        if self.radius is None:
            yield np.arange(n_rows)
            return
        yield index.within(code, self.radius)
        if self.widen:
            for step in range(1, SUBSTRING_BITS + 1):
                yield index.within(code, self.radius + step * len(code))


class VectorIndex:
    """Index of the valid vectors in ``embeddings`` (vec_id, embedding) and their binary codes.

    Both indexed rows and queries are dropped if the id is null or the vector is null, empty, all
    zeros, or has a null or non-finite component. Duplicate ids keep their smallest vector. Shorter
    vectors are zero-padded. Other columns are ignored.
    """

    def __init__(
        self, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ):
        self.settings = settings
        # Fit the quantizer before deduplicating ids, so the vectors are shuffled only once.
        valid_df = _filter_valid_vectors(embeddings)
        deduplicated_df = _deduplicate_valid_vectors(embeddings)
        dim = valid_df.agg(F.max(F.size("embedding"))).first()[0]
        sample = self._draw(valid_df, settings.sample_rows).toArrow()["embedding"]
        training_vectors = _to_matrix(sample, dim) if dim else np.zeros((1, 1))
        self.quantizer = Quantizer.fit(
            training_vectors, settings.substrings, settings.seed
        )
        schema = deduplicated_df.withColumn(
            "code", F.lit(None).cast("array<int>")
        ).schema
        encoded_df = deduplicated_df.mapInArrow(
            partial(_add_codes, self.quantizer), schema
        )
        self.rows = materialize(encoded_df, "vector-index")
        self.size = self.rows.count()

    def search(
        self, queries: DataFrame, k: int, radius: int | None = None
    ) -> DataFrame:
        """Return query_id, rank (1-based), vec_id and score for each query's top ``k`` results.

        ``queries`` has the same columns as the index input, and a query never matches its own id.
        The score is the exact inner product in double precision; ties go to the smaller id. Queries
        with fewer than ``k`` candidates are retried with a wider radius, so fewer rows are returned
        only if the index is too small.
        """
        queries = materialize(_deduplicate_valid_vectors(queries), "queries")
        radius = self._calibrate(queries, k) if radius is None else radius
        results = self._scan(queries, k, radius)
        completed_ids = results.filter(F.col("rank") == k).select("query_id")
        retry_queries = materialize(
            queries.join(completed_ids.toDF("vec_id"), "vec_id", "anti"), "queries"
        )
        if retry_queries.isEmpty():
            return results.drop("distance")
        retry_results = self._scan(retry_queries, k, radius, widen=True)
        return (
            results.join(completed_ids, "query_id", "semi")
            .unionByName(retry_results)
            .drop("distance")
        )

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Like ``search``, but by brute force."""
        return self._scan(
            materialize(_deduplicate_valid_vectors(queries), "queries"), k, radius=None
        ).drop("distance")

    def _calibrate(self, queries: DataFrame, k: int) -> int:
        sample = materialize(
            self._draw(queries, self.settings.calibration_queries), "queries"
        )
        ground_truth = self._scan(sample, k, radius=None)
        distances = ground_truth.select("distance").toArrow()["distance"].to_numpy()
        if not len(distances):
            return 0
        radius = int(np.quantile(distances, self.settings.recall, method="higher"))
        log.info("radius %d has a recall of %.3f", radius, np.mean(distances <= radius))
        return radius

    def _scan(
        self, queries: DataFrame, k: int, radius: int | None, widen: bool = False
    ) -> DataFrame:
        """Search the whole index for all ``queries``, materializing the results of each pass."""
        spark = queries.sparkSession
        # Radius expansion depends on the sharding, and results must not vary with cluster size.
        cores = 1 if widen else spark.sparkContext.defaultParallelism
        grid = _Grid.plan(self.size, queries.count(), cores, self.settings)
        params = _SearchParams(self.quantizer, k, radius, widen)
        pass_id = F.pmod(F.hash("vec_id"), grid.passes)
        pass_results = (
            self._one_pass(queries.filter(pass_id == n), params, grid)
            for n in range(grid.passes)
        )
        return materialize_sequentially(spark, pass_results, "neighbours")

    def _one_pass(
        self, queries: DataFrame, params: _SearchParams, grid: _Grid
    ) -> DataFrame:
        """Search every shard for every query block and merge the results into a top k per query."""
        shards, blocks = grid.shards, grid.blocks
        n_tasks = min(shards * blocks, _MAX_TASKS)

        def hash_bucket(n_buckets: int) -> Column:
            return F.pmod(F.xxhash64("vec_id"), n_buckets)

        def explode_buckets(n_buckets: int) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_buckets - 1)))

        def group_by_cell(df: DataFrame, shard: Column, block: Column) -> GroupedData:
            bucketed_df = df.select("*", shard.alias("shard"), block.alias("block"))
            task_id = ((F.col("shard") * blocks + F.col("block")) % n_tasks).cast("int")
            # Grid cells are small but compute-heavy, so Spark must not coalesce them by size.
            partitioned_df = bucketed_df.withColumn("task", task_id).repartitionById(
                n_tasks, "task"
            )
            return partitioned_df.groupBy("task", "shard", "block")

        grouped_queries = group_by_cell(
            queries, explode_buckets(shards), hash_bucket(blocks)
        )
        cells = grouped_queries.cogroup(
            group_by_cell(self.rows, hash_bucket(shards), explode_buckets(blocks))
        )
        shard_results = cells.applyInArrow(
            lambda block, shard: params.search(block, shard),
            "query_id long, vec_id long, score double, distance int",
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked_df = shard_results.withColumn("rank", F.row_number().over(rank_window))
        return ranked_df.filter(F.col("rank") <= params.k).select(
            "query_id", "rank", "vec_id", "score", "distance"
        )

    def _draw(self, df: DataFrame, sample_size: int) -> DataFrame:
        sort_key = F.xxhash64("vec_id", F.lit(self.settings.seed))
        return df.orderBy(sort_key, "vec_id", "embedding").limit(sample_size)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``results``, or 1 if there are none."""
    n_expected = ground_truth.count()
    return (
        ground_truth.join(results, ["query_id", "vec_id"], "semi").count() / n_expected
        if n_expected
        else 1.0
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def _deduplicate_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(df)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix, truncating or zero-padding to ``dim``."""
    lengths = pc.list_value_length(list_array).to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        list_array
    ).to_numpy()
    return matrix[:, :dim]


def _add_codes(
    quantizer: Quantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = quantizer.codes(_to_matrix(batch["embedding"], len(quantizer.mean)))
        yield batch.append_column(
            "code", pa.array(codes.tolist(), pa.list_(pa.int32()))
        )


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, with ties going to the smaller id."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.lexsort((ids[indices], -scores[indices]))[:k]]
