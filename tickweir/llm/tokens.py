"""Tokenize documents and split the token ids into pieces that fit a training sequence.

Ids are serialized as little-endian unsigned 32-bit integers in binary values, the layout that
training jobs memory-map.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

ID_BYTES = 4

# Larger chunks deduplicate more words but use more memory: about ten times this size.
_CHUNK_BYTES = 6 << 20

_LATIN_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())

# Detects tokenizers that preserve case or use context across whitespace or punctuation.
_PROBE_TEXT = " ".join(
    [
        "The  quick\tFOX's den,\r\n\n isn't 1234 m² <|endoftext|> é ́ ΟΔΟΣ 東京",
        *(f"{letter}ab{letter}" for letter in _LATIN_LETTERS),
        *(f"word{mark} {mark}word{mark}{mark}" for mark in string.punctuation),
    ]
)


class Encoder:
    """Encodes text to token ids using a ``tokenizers`` definition, without adding special tokens.

    If the tokenizer lowercases, and encodes each word and its trailing punctuation independently,
    then words are deduplicated and encoded only once per batch, which is about ten times as fast.
    A probe text determines whether this fast path applies. Other tokenizers fall back to encoding
    whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {
            ord(letter): self._as_model_sees(letter) for letter in _LATIN_LETTERS
        }
        probe = pa.array([_PROBE_TEXT])
        self.is_word_wise = self._by_words(probe) == self._whole(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a binary array with the token ids of each text. Nulls are treated as empty."""
        texts = texts.fill_null("")
        return self._by_words(texts) if self.is_word_wise else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return _pack_token_ids(
            encode(text).ids for text in texts.to_numpy(zero_copy_only=False)
        )

    def _by_words(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        ids = _encode_with_dedup(self._words, words.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode letters and trailing punctuation separately, since most words have that form."""
        suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
        is_plain = pc.equal(pc.utf8_ltrim(suffixes, string.punctuation), "")
        stems = pc.utf8_lower(
            pc.if_else(is_plain, pc.utf8_rtrim(words, string.punctuation), "")
        )
        remainders = pc.if_else(is_plain, suffixes, words)
        return pc.binary_join_element_wise(
            _encode_with_dedup(self._stems, stems),
            _encode_with_dedup(self._whole, remainders),
            b"",
        )

    def _stems(self, stems: pa.Array) -> pa.Array:
        """Encode letter-only stems directly with the tokenizer model, as they need no splitting."""
        tokenize = self._tokenizer.model.tokenize
        normalized = " ".join(stems.to_numpy(zero_copy_only=False)).translate(
            self._spelling
        )
        return _pack_token_ids(
            [token.id for token in tokenize(stem)] for stem in normalized.split(" ")
        )

    def _as_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer is not None else letter
        return (
            letter
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(letter)[0][0]
        )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Encode each ``text``, append ``end_id``, and split into pieces of at most ``max_length`` ids.

    Returns doc_id, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids``. Null or empty text produces one piece containing only ``end_id``. Every row is treated
    as a document, even with a null or duplicate id. Other columns are ignored. ``tokenizer_file``
    is read on the driver and shipped with the tasks, so executors need no local copy.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return docs.select("doc_id", "text").mapInArrow(
        partial(_tokenize_batches, definition, max_length, end_id),
        StructType([docs.schema["doc_id"], *piece_schema]),
    )


def _tokenize_batches(
    definition: str, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for chunk in _split_batches(batches):
        encoder = encoder or Encoder(definition)
        row_indices, starts, pieces = [], [], []
        for row_index, value in enumerate(encoder.encode(chunk["text"])):
            ids = value.as_py() + pack("<I", end_id)
            for start in range(0, len(ids) // ID_BYTES, max_length):
                row_indices.append(row_index)
                starts.append(start)
                pieces.append(ids[start * ID_BYTES : (start + max_length) * ID_BYTES])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "piece": pa.array(
                    [start // max_length for start in starts], pa.int32()
                ),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(
                    [len(piece) // ID_BYTES for piece in pieces], pa.int64()
                ),
                "ids": pa.array(pieces, pa.binary()),
            }
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch evenly by row count into chunks that average at most ``_CHUNK_BYTES``."""
    for batch in batches:
        for indices in np.array_split(
            np.arange(len(batch)), batch.nbytes // _CHUNK_BYTES + 1
        ):
            if len(indices):
                yield batch.slice(indices[0], len(indices))


def _encode_with_dedup(
    encode: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    dict_array = values.dictionary_encode()
    return encode(dict_array.dictionary).take(dict_array.indices)


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    return pa.array([pack(f"<{len(ids)}I", *ids) for ids in id_lists], pa.binary())
