"""Word and shingle hashing, and an Arrow UDF wrapper for running text functions in Spark.

A word is a run of characters other than ASCII whitespace. Null text is treated as empty.
"""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tickweir.functions.columns import ColumnOrName

WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Long texts are processed in chunks of about this size to bound memory usage.
PART_SIZE = 1 << 20

# 2**64 divided by the golden ratio, the usual odd multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace nulls in ``text`` with the empty string."""
    return F.coalesce(text, F.lit(""))


def map_texts(
    function: Callable[[Iterator[str]], Iterable],
    result_type: pa.DataType,
    text: ColumnOrName,
) -> Column:
    """Apply ``function`` to each Arrow batch of texts. It must yield one value per text."""

    # Unlike iterator UDFs, multiple scalar UDFs share one Python worker.
    @F.arrow_udf(from_arrow_type(result_type))
    def map_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(function(value.as_py() or "" for value in batch)), result_type
        )

    return map_batch(text)


def word_hashes(data: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word in a UTF-8 text, in order."""
    words = data.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def iter_shingle_hashes(text: str, width: int) -> Iterator[np.ndarray]:
    """Yield 64-bit hashes of all ``width``-word shingles, chunk by chunk, with A-Z lowercased.

    A text with fewer words produces one shingle of all its words. A text without words has none.
    """
    words = np.empty(0, np.uint64)
    is_short = True
    for chunk in _iter_word_aligned_chunks(text.encode()):
        overlap = words[max(0, len(words) - width + 1) :]
        words = np.concatenate([overlap, word_hashes(chunk.lower())])
        if len(words) >= width:
            is_short = False
            yield _ngram_hashes(words, width)
    if is_short and len(words):
        yield _ngram_hashes(words, len(words))


def sorted_unique(chunks: Iterable[np.ndarray]) -> np.ndarray:
    """Return the distinct hashes in ``chunks`` in ascending order."""
    hashes = np.sort(np.concatenate([np.empty(0, np.uint64), *chunks]))
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    return hashes[is_first]


def _iter_word_aligned_chunks(data: bytes) -> Iterator[bytes]:
    whitespace, start = re.compile(rb"\s"), 0
    while boundary := whitespace.search(data, start + PART_SIZE):
        yield data[start : boundary.start()]
        start = boundary.end()
    yield data[start:]


def _ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
    return hashes
