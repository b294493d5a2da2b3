import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents_df,
    sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from tickweir.llm import packing, queries, tokens


def read_tokenizer_definition(filename=queries.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def as_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def expected_pieces(rows):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            yield doc_id, piece_index, start, len(piece_tokens), as_bytes(piece_tokens)


def best_fit_decreasing(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            n for n, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def get_sequence_lengths(slots):
    """Return sorted sequence lengths, asserting (sequence, offset, length) slots are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = Random(1)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    fragments = [*map(chr, range(0x180)), *"     ..,'ΣİẞḰ 　語😀", "'s", "'LL", "The"]
    fragments += ["<|endoftext|>", "straße", "ÉTÉ"] * 5 + [" "] * 100
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    encoder = tokens.Encoder(read_tokenizer_definition(name))
    assert encoder.is_word_wise == name.startswith("word")
    for text, token_ids in zip(
        texts, encoder.encode(pa.array(["cut", *texts])[1:]).to_pylist()
    ):
        assert token_ids == as_bytes(
            tokenizer.encode(text, add_special_tokens=False).ids
        ), text


@pytest.mark.parametrize("seed", range(20))
def test_histogram_plan_matches_best_fit_decreasing(seed):
    rng = Random(seed)
    capacity = rng.choice([1, 7, 64, 300])
    lengths = [rng.randint(1, rng.randint(1, capacity)) for _ in range(seed * 40)]
    plan = packing.plan_slots(Counter(lengths), capacity)
    slots = [
        (
            first_sequence_id + n // pieces_per_sequence,
            offset + n % pieces_per_sequence * length,
            length,
        )
        for length, _, count, first_sequence_id, pieces_per_sequence, offset in plan
        for n in range(count)
    ]
    assert get_sequence_lengths(slots) == best_fit_decreasing(lengths, capacity)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    rng = Random(2)
    histogram = {length: rng.randrange(10**10) for length in range(1, 2049)}
    assert len(packing.plan_slots(histogram, 2048)) < 2 * 2048 * 11


def test_sample_table_packing_matches_best_fit_decreasing(spark, sample_dir):
    rows = queries.read_corpus_table(spark, sample_dir, "documents")[
        "doc_id", "text"
    ].collect()
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows)]
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted_tuples(row[:5] for row in packed_rows) == sorted_tuples(expected)
    sequence_lengths = get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert sequence_lengths == best_fit_decreasing(
        [piece[3] for piece in expected], 2048
    )


def test_packs_edge_case_documents_without_losing_tokens(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(100_000)),
    ]
    rows += [(10 + extra, "a " * (2046 + extra)) for extra in range(3)]
    pieces_df = queries.tokenize_documents(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    packed_df = packing.pack_pieces(
        with_conflicting_columns(pieces_df.selectExpr("*", "'x' offset")), 2048
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert sorted_tuples(row[:5] for row in packed_rows) == sorted_tuples(
        expected_pieces(rows)
    )
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert (
            sequence.ids[4 * row.offset :].startswith(row.ids)
            and len(sequence.ids) <= 4 * 2048
        )
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        assert row.before == "my before"


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    pieces_df = spark.createDataFrame(
        [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_pieces(pieces_df, 10)
