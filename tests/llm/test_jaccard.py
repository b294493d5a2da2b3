import re
from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from tickweir.llm import blocking, queries
from tickweir.llm.block_search import BlockSearch
from tickweir.llm.components import connected_components
from tickweir.llm.divide_skip import InvertedIndex, merge_skip
from tickweir.llm.jaccard import (
    SimilaritySettings,
    drop_near_duplicates,
    jaccard_groups,
    jaccard_join,
)


def shingles(text, width):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def label_components(adjacency):
    labels = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += adjacency[node]
    return labels


def brute_force_jaccard_join(rows, similarity):
    shingle_sets = {doc_id: shingles(text, similarity.width) for doc_id, text in rows}
    numerator, denominator = similarity.threshold.as_integer_ratio()

    def meets_threshold(a, b):
        return a and (numerator + denominator) * len(a & b) >= numerator * (
            len(a) + len(b)
        )

    adjacency = {
        n: [
            m
            for m in shingle_sets
            if m != n and meets_threshold(shingle_sets[n], shingle_sets[m])
        ]
        for n in shingle_sets
    }
    groups = label_components(adjacency)
    return sorted_tuples(
        (n, len(shingle_sets[n]), groups[n], len(adjacency[n])) for n in shingle_sets
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"x{rng.randrange(3)}"]
    return " ".join(words)


def generate_near_duplicate_clusters(rng):
    """Generate a large cluster, a chain, small clusters of varied text length, and boilerplate."""
    texts = [
        apply_random_edits(generate_text(150), rng.randrange(6), rng)
        for _ in range(250)
    ]
    chain_words = generate_text(400, 1).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 4)]
    for num_words in range(1, 120, 2):
        base = generate_text(num_words, 10 + num_words)
        texts += [
            base,
            f"{base} end",
            f"{base} the end",
            apply_random_edits(base, 1, rng),
        ]
    texts += [f"{generate_text(100, 2)} {generate_text(n, 500 + n)}" for n in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_index_search_and_merge_skip_match_brute_force_counts():
    rng = np.random.default_rng(1)
    records = [
        np.flatnonzero(rng.random(60) < 0.95 ** np.arange(60)) for _ in range(80)
    ]
    index = InvertedIndex(records)
    for query in records:
        overlaps = np.array([len(np.intersect1d(query, record)) for record in records])
        min_overlaps = rng.integers(1, 5, 80) + rng.integers(14)
        min_overlaps[rng.random(80) < 0.2] = 0
        expected = np.flatnonzero((min_overlaps > 0) & (overlaps >= min_overlaps))
        assert index.search(np.append(query, 99), min_overlaps) == expected.tolist()

    posting_lists = [record.tolist() for record in records[:12]] + [[]]
    counts = sorted(Counter(sum(posting_lists, [])).items())
    for threshold in range(1, 15):
        assert list(merge_skip(posting_lists, threshold)) == [
            c for c in counts if c[1] >= threshold
        ]


@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(4, 5), Fraction(1, 2)])
def test_sets_at_threshold_share_more_signatures_than_extra_parts(threshold):
    rng = np.random.default_rng(2)
    for union_size in range(10, 400):
        hashes = rng.integers(2**64, size=union_size, dtype=np.uint64)
        difference_size = int(union_size * (1 - threshold))
        for num_right_only in (0, difference_size // 2):
            pair = np.sort(hashes[num_right_only:]), np.sort(
                hashes[: union_size - difference_size + num_right_only]
            )
            shared_signatures = np.intersect1d(
                *(blocking.compute_part_signatures(s, threshold) for s in pair)
            )
            assert any(
                count
                > blocking._num_extra_parts(
                    blocking._max_difference(size_class, threshold)
                )
                for size_class, count in Counter(shared_signatures & 0xFF).items()
            )


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(3, 0.9, tile_shingles=30_000), SimilaritySettings()],
    ids=["tiled", "default"],
)
def test_jaccard_join_matches_brute_force(spark, similarity):
    rows = generate_near_duplicate_clusters(Random(3))
    result_df = jaccard_join(make_documents_df(spark, rows), similarity)
    assert sorted_tuples(result_df.collect()) == brute_force_jaccard_join(
        rows, similarity
    )


def test_skipping_already_connected_pairs_preserves_groups(spark):
    rows = generate_near_duplicate_clusters(Random(5))
    similarity = SimilaritySettings(3, 0.9, tile_shingles=60_000)
    groups_df = jaccard_groups(make_documents_df(spark, rows), similarity)
    assert sorted_tuples(groups_df.collect()) == [
        row[:3] for row in brute_force_jaccard_join(rows, similarity)
    ]


def test_large_near_duplicate_cluster_is_connected_without_comparing_all_pairs(spark):
    rows = [(0, n, 1, 99, f"{generate_text(100)} copy{n}") for n in range(3000)]
    members_df = spark.createDataFrame(
        rows, ["block", "set_no", "copies", "n_shingles", "text"]
    )
    edges_df = BlockSearch(3, Fraction(9, 10), tile_shingles=200_000).connecting_links(
        members_df
    )
    assert edges_df.groupBy().sum("links").first()[0] < 0.05 * len(rows) ** 2
    components_df = connected_components(edges_df.select("set_no", "joined_to"))
    assert components_df.groupBy("component").count().collect() == [(0, len(rows))]


def test_sample_table_groups_match_brute_force(spark, sample_dir):
    rows = queries.read_corpus_table(spark, sample_dir, "documents")[
        "doc_id", "text"
    ].collect()
    actual = queries.near_duplicate_groups(spark, sample_dir).collect()
    assert sorted_tuples(actual) == [
        row[:3] for row in brute_force_jaccard_join(rows, queries.NEAR_DUPLICATES)
    ]


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = " ".join(map(str, range(250_002)))
    rows = [(1, None), (2, ""), (2, ""), (3, " \n"), (4, "One two"), (None, "one  TWO")]
    rows += [
        (None, "alone"),
        (5, "a b c"),
        (5, "a b c"),
        (5, "x"),
        (7, long_text),
        (6, f"{long_text} end"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    expected = [(1, 0, 1, 0), (2, 0, 2, 0), (2, 0, 2, 0), (3, 0, 3, 0), (4, 1, 4, 1)]
    expected += [
        (None, 1, 4, 1),
        (None, 1, None, 0),
        (5, 1, 5, 1),
        (5, 1, 5, 1),
        (5, 1, 5, 0),
    ]
    expected += [(7, 250_000, 6, 1), (6, 250_001, 6, 1)]
    similarity = queries.NEAR_DUPLICATES
    assert sorted_tuples(jaccard_join(docs, similarity).collect()) == sorted_tuples(
        expected
    )
    expected_deduplicated = [
        row for i, row in enumerate(docs.collect()) if i not in (5, 8, 10)
    ]
    assert sorted_tuples(
        drop_near_duplicates(docs, similarity).collect()
    ) == sorted_tuples(expected_deduplicated)


def test_finds_connected_components_spanning_multiple_tasks(spark):
    nodes = Random(4).sample(range(-500, 500), 400)
    edges = [*zip(nodes[:199], nodes[1:200]), *((600, node) for node in nodes[200:])]
    adjacency = {node: [] for node in (*nodes, 600)}
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    edges_df = spark.createDataFrame(
        [*edges, (700, 700), (701, None)], "a long, b long"
    )
    components_df = connected_components(edges_df, edges_per_task=100)
    assert sorted(components_df.collect()) == sorted(
        label_components(adjacency).items()
    )
