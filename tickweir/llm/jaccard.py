"""Exact Jaccard similarity self-join on word shingles, and near-duplicate document clustering.

1. Documents with identical shingle sets are counted and deduplicated into a single set.
2. ``blocking`` partitions the sets into blocks without separating any similar pair. Most sets have
   no candidate match, so their texts are never shuffled.
3. ``block_search`` finds the similar pairs (links) within each block by T-occurrence search.
4. ``components`` clusters the linked sets into connected components.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.llm.block_search import BlockSearch
from tickweir.llm.blocking import find_blocks, compute_part_signatures
from tickweir.llm.components import connected_components
from tickweir.llm.staging import materialize
from tickweir.llm.texts import map_texts, iter_shingle_hashes, sorted_unique
from tickweir.operators.joins import broadcast_if_small, look_up

_PROFILE_TYPE = pa.struct(
    [
        ("digest", pa.binary()),
        ("n_shingles", pa.int64()),
        ("signatures", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching documents by Jaccard similarity.

    Two documents match if the similarity of their ``width``-word shingle sets is at least
    ``threshold``. ``tile_shingles`` limits the shingles per task and does not affect the result.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    tile_shingles: int = 500_000

    def __post_init__(self):
        # Parse via str to get the exact decimal value: the float 0.9 is slightly above 9/10.
        object.__setattr__(self, "threshold", Fraction(str(self.threshold)))
        if (
            self.width < 1
            or not 0 < self.threshold <= 1
            or self.threshold.denominator > 10**6
        ):
            raise ValueError(
                "width must be positive, and threshold a short fraction in (0, 1]"
            )


def jaccard_join(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and n_links for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` is the
    number of other rows it matches directly. A-Z are lowercased. A text shorter than the shingle
    width forms a single shingle; a null or blank text has no shingles and matches nothing. Rows
    with duplicate ids are separate documents, and ``component_id`` is null only if every id in the
    component is null. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    return _select_output_columns(
        _cluster_documents(docs, similarity, count_links=True)
    )


def jaccard_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Like ``jaccard_join``, but omit ``n_links`` to skip most pairs in large clusters."""
    return _select_output_columns(
        _cluster_documents(docs, similarity, count_links=False)
    ).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, with all columns."""
    linked_docs = _cluster_documents(docs, similarity, count_links=False).filter(
        F.col("n_links") > 0
    )
    key_counts = linked_docs.groupBy(
        "origin", (F.col("origin") == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("leads") | (F.col("count") > 1)), "surplus"
    )
    keyed_docs = docs.select(F.struct("*").alias("doc"), _row_key())
    unique_docs = keyed_docs.join(broadcast_if_small(duplicate_keys), "origin", "anti")
    duplicate_leaders = keyed_docs.join(
        broadcast_if_small(duplicate_keys.filter("leads")), "origin", "semi"
    )
    return unique_docs.unionByName(duplicate_leaders.dropDuplicates(["origin"])).select(
        "doc.*"
    )


def _row_key() -> Column:
    """Build a key that sorts by id, nulls last, and distinguishes duplicate ids by text hash."""
    is_null = F.col("doc_id").isNull().alias("is_null")
    return F.struct(is_null, "doc_id", F.xxhash64("text").alias("text_hash")).alias(
        "origin"
    )


def _select_output_columns(clustered_docs: DataFrame) -> DataFrame:
    component_id = F.col("leader.doc_id").alias("component_id")
    return clustered_docs.select("origin.doc_id", "n_shingles", component_id, "n_links")


def _cluster_documents(
    docs: DataFrame, similarity: SimilaritySettings, count_links: bool
) -> DataFrame:
    """Return each row's key (``origin``), n_shingles, n_links and cluster ``leader``.

    ``leader`` is the smallest row key in the cluster. If ``count_links`` is false, n_links only
    indicates whether the row has any matches.
    """
    profile = map_texts(
        partial(_compute_profiles, similarity), _PROFILE_TYPE, "text"
    ).alias("profile")
    profiles = materialize(
        docs.select(_row_key(), profile).select(
            F.monotonically_increasing_id().alias("set_no"), "origin", "profile.*"
        ),
        "profiles",
    )
    shingle_sets = materialize(
        profiles.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("set_no").alias("set_no"),
            F.min("origin").alias("origin"),
            F.count("*").alias("copies"),
        ),
        "sets",
    )
    blocks = find_blocks(profiles, shingle_sets, similarity.threshold)
    members = _get_block_members(docs, shingle_sets, blocks)
    search = BlockSearch(
        similarity.width, similarity.threshold, similarity.tile_shingles
    )
    links = (
        search.all_links(members) if count_links else search.connecting_links(members)
    )
    clustered_docs = look_up(
        profiles.drop("signatures"), _cluster_sets(shingle_sets, links), ["digest"]
    )
    return clustered_docs.select(
        "origin",
        "n_shingles",
        F.coalesce("leader", "origin").alias("leader"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _get_block_members(
    docs: DataFrame, shingle_sets: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return the shingle sets assigned to a block, each with one representative text."""
    members = materialize(shingle_sets.drop("digest").join(blocks, "set_no"), "blocks")
    texts = docs.select(_row_key(), "text").join(broadcast_if_small(members), "origin")
    return materialize(texts.drop("origin").dropDuplicates(["set_no"]), "block-members")


def _cluster_sets(shingle_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest``, ``leader`` and ``n_links`` for sets whose documents have a match."""
    components = connected_components(links.select("set_no", "joined_to"))
    degrees = links.groupBy("set_no").agg(F.sum("links").alias("links"))
    linked_sets = (
        shingle_sets.join(degrees, "set_no", "left")
        .join(components.withColumnRenamed("node", "set_no"), "set_no", "left")
        .select(
            "digest",
            "origin",
            F.coalesce("component", "set_no").alias("component"),
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )
    )
    linked_sets = materialize(linked_sets.filter(F.col("n_links") > 0), "linked-sets")
    leaders = materialize(
        linked_sets.groupBy("component").agg(F.min("origin").alias("leader")), "leaders"
    )
    return look_up(linked_sets, leaders, ["component"]).select(
        "digest", "leader", "n_links"
    )


def _compute_profiles(
    similarity: SimilaritySettings, texts: Iterator[str]
) -> Iterator[tuple]:
    seen_digests = set()
    for text in texts:
        hashes = sorted_unique(iter_shingle_hashes(text, similarity.width))
        digest = xxhash.xxh3_128_digest(hashes.tobytes())
        # A shingle set is represented by its first row, so skip the signatures for duplicates.
        signatures = (
            None
            if digest in seen_digests
            else compute_part_signatures(hashes, similarity.threshold)
        )
        seen_digests.add(digest)
        yield digest, len(hashes), signatures
