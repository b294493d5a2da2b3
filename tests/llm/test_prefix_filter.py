from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.llm.corpus import generate_text
from tickweir.llm import prefix_filter
from tickweir.llm.block_search import BlockSearch
from tickweir.llm.components import connected_components
from tickweir.llm.prefix_filter import split_blocks
from tickweir.llm.staging import materialize


def shingles(text, width):
    words = text.split()
    return set(zip(*(words[offset:] for offset in range(width))))


def run_split_blocks(spark, texts, width, threshold):
    rows = [
        (0, set_no, len(shingles(text, width)), text)
        for set_no, text in enumerate(texts)
    ]
    members_df = spark.createDataFrame(
        rows, "block long, set_no long, n_shingles long, text string"
    )
    split_df = split_blocks(materialize(members_df, "members"), width, threshold)
    return dict(split_df.select("set_no", "block").collect())


def test_splits_groups_that_share_only_boilerplate(spark):
    boilerplate = generate_text(150, seed=1000)
    paired_texts = [
        f"{boilerplate} {generate_text(100, n // 2)} end{n}" for n in range(400)
    ]
    clustered_texts = [
        f"{boilerplate} {generate_text(100, 2000 + n % 2)} end{n}" for n in range(200)
    ]
    unique_texts = [f"{boilerplate} {generate_text(100, 3000 + n)}" for n in range(50)]
    blocks = run_split_blocks(
        spark, paired_texts + clustered_texts + unique_texts, 5, Fraction(4, 5)
    )
    assert sorted(blocks) == list(range(600))
    assert all(blocks[n] == blocks[n + 1] for n in range(0, 400, 2))
    assert Counter(Counter(blocks.values()).values()) == {2: 200, 100: 2}


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_pairs_at_or_above_threshold_stay_in_same_block(spark, threshold):
    rng, texts = Random(5), []
    for cluster_id in range(120):
        words = [f"usual{n}" for n in range(rng.randrange(12))]
        words += [f"family{cluster_id}-{n}" for n in range(rng.randint(1, 8))]
        for _ in range(4):
            sampled_words = [word for word in words if rng.random() < 0.9]
            unique_words = [
                f"own{len(texts)}-{n}" for n in range(rng.randint(not sampled_words, 2))
            ]
            texts.append(" ".join(sampled_words + unique_words))
    sets = [shingles(text, 1) for text in texts]
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    }
    blocks = run_split_blocks(spark, texts, 1, threshold)
    assert threshold in similarities.values() and len(set(blocks.values())) > 10
    assert all(
        blocks[a] == blocks[b]
        for (a, b), value in similarities.items()
        if value >= threshold
    )


def test_empty_input_returns_no_blocks(spark):
    assert run_split_blocks(spark, [], 5, Fraction(4, 5)) == {}


def test_large_clusters_in_one_block_are_not_exploded_per_shingle(spark, monkeypatch):
    texts = []
    for set_no in range(900):
        # Synthetic data: three large near-duplicate clusters, with one word replaced in each copy.
        words = generate_text(100, set_no % 3).split()
        words[set_no // 3 % 100] = f"edit{set_no}"
        texts.append(" ".join([generate_text(150, seed=1000), *words]))
    rows = [
        (0, set_no, 1, len(shingles(text, 5)), text)
        for set_no, text in enumerate(texts)
    ]
    members_df = spark.createDataFrame(
        rows, ["block", "set_no", "copies", "n_shingles", "text"]
    )
    original_held_bundles = prefix_filter._held_bundles
    row_counts = []

    def held_bundles_spy(*args):
        bundles_df = original_held_bundles(*args)
        row_counts.append(bundles_df.count())
        return bundles_df

    monkeypatch.setattr(prefix_filter, "_held_bundles", held_bundles_spy)
    search = BlockSearch(5, Fraction(4, 5), tile_shingles=200_000)
    edges_df = search.connecting_links(materialize(members_df, "members"))
    components_df = connected_components(edges_df.select("set_no", "joined_to"))
    assert dict(components_df.collect()) == {
        set_no: set_no % 3 for set_no in range(900)
    }
    assert 0 < sum(row_counts) < len(texts)


def test_keeps_match_of_smallest_set_in_unit_and_drops_unmatched_units(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    # Within unit 0, set 3 matches only set 0, exactly at the threshold. Set 4 matches only set 3.
    sets = [
        (0, make_text("a", 20)),
        (0, make_text("a", 25)),
        (0, make_text("a", 31)),
        (3, make_text("a", 16)),
    ]
    sets += [(4, make_text("a", 13)), (5, make_text("b", 20)), (5, make_text("b", 21))]
    sets += [(set_no, make_text(f"own{set_no}-", 20)) for set_no in range(7, 12)]
    rows = [
        (0, set_no, unit, len(text.split()), text)
        for set_no, (unit, text) in enumerate(sets)
    ]
    members_df = spark.createDataFrame(
        rows, ["block", "set_no", "unit", "n_shingles", "text"]
    )
    split_df = split_blocks(
        materialize(members_df, "members"), 1, Fraction(4, 5), "unit"
    )
    blocks = dict(split_df.select("set_no", "block").collect())
    assert sorted(blocks) == [0, 1, 2, 3, 4] and len(set(blocks.values())) == 1
