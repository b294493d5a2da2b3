"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of its most frequent words. A text is
compressed with every dictionary, and the language with the smallest output is predicted. The
prediction is rejected if the margin over the runner-up is too small, as happens with mixed,
unknown or very short texts.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweir.functions.columns import ColumnOrName
from tickweir.llm.texts import map_texts

UNDETERMINED = "und"

# In longer blocks, matches within the text itself would outweigh dictionary matches.
_BLOCK_CHARACTERS = 4096
_COMPRESSION_LEVEL = 5
_MIN_MATCH = 4

# Translation table that maps every non-letter ASCII character to a space.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

_PREDICTION_TYPE = pa.struct(
    [
        ("language", pa.string()),
        ("nearest", pa.string()),
        ("margin", pa.float64()),
        ("confidence", pa.float64()),
    ]
)


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for training a language identification model.

    ``examples_per_language`` and ``max_languages`` limit the training sample and the model size.
    ``min_margin`` is the minimum reduction in compressed size, relative to the runner-up, required
    to accept a prediction.
    """

    examples_per_language: int = 1000
    max_languages: int = 500
    dictionary_bytes: int = 65_536
    min_margin: float = 0.03


@dataclass(frozen=True)
class LanguageModel:
    """Per-language compression dictionaries, in descending order of language frequency."""

    dictionaries: dict[str, bytes]
    min_margin: float

    def guesses(self, texts: Iterator[str]) -> Iterator[tuple[str, str, float, float]]:
        """Yield a prediction for each text. See ``identify_language`` for the fields."""
        languages = list(self.dictionaries)
        compressors = [
            _build_compressor(content) for content in self.dictionaries.values()
        ]
        for text in texts:
            if not languages or not any(map(str.isalpha, text)):
                yield UNDETERMINED, UNDETERMINED, 0.0, 0.0
                continue
            sizes = np.zeros(len(languages))
            for block in _iter_normalized_blocks(text):
                sizes += [len(compressor.compress(block)) for compressor in compressors]
            best, *others = np.argsort(sizes, kind="stable")
            margin = float(1 - sizes[best] / sizes[others[0]]) if others else 1.0
            prediction = languages[best] if margin >= self.min_margin else UNDETERMINED
            confidence = margin / (margin + self.min_margin) if margin else 0.0
            yield prediction, languages[best], margin, confidence


def identify_language(model: LanguageModel, text: ColumnOrName) -> Column:
    """Predict the language of the whole text, returning a struct with these fields:

    - ``nearest``: the language that compresses it best; ties go to the more frequent language;
    - ``margin``: the reduction in compressed size relative to the runner-up;
    - ``confidence``: the margin scaled from 0 to 1, where 0.5 is the acceptance threshold;
    - ``language``: ``nearest`` if the margin is at least ``min_margin``, otherwise "und".

    If the text is null or has no letters, or the model is empty, both language fields are "und"
    and both scores are 0.
    """
    return map_texts(model.guesses, _PREDICTION_TYPE, text)


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train on ``docs`` (text, lang), sampling each language's distinct texts in hash order.

    Other columns and rows with no language or no letters are ignored. Empty input returns an empty
    model. Raises ValueError if there are more than ``max_languages`` languages.
    """
    valid_docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labelled_docs = valid_docs.select("lang", "text", F.xxhash64("text").alias("draw"))
    language_counts = labelled_docs.groupBy("lang").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("draw")
    )
    top_languages = language_counts.orderBy(F.desc("rows"), "lang").take(
        settings.max_languages + 1
    )
    if len(top_languages) > settings.max_languages:
        raise ValueError(
            f"the documents have more than {settings.max_languages} languages"
        )

    distinct_counts = {lang: count for lang, _, count in top_languages}
    examples = _sample_examples(
        labelled_docs, distinct_counts, settings.examples_per_language
    )
    contents = dict(_build_dictionaries(examples, settings.dictionary_bytes).collect())
    dictionaries = {
        lang: f" {contents.get(lang, '')} ".encode() for lang in distinct_counts
    }
    return LanguageModel(dictionaries, settings.min_margin)


def _sample_examples(
    labelled_docs: DataFrame, distinct_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Select the ``sample_size`` distinct texts with the lowest hashes in each language.

    Hashes well above the expected cutoff are filtered out during the scan.
    """
    oversample_size = 1.5 * sample_size + 20
    fractions = [
        F.lit(x)
        for lang, count in distinct_counts.items()
        for x in (lang, oversample_size / count)
    ]
    sample_fraction = F.create_map(*fractions).cast("map<string, double>")[
        F.col("lang")
    ]
    return (
        labelled_docs.filter(F.col("draw") / 2.0**64 + 0.5 <= sample_fraction)
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= sample_size)
    )


def _build_dictionaries(examples: DataFrame, dictionary_bytes: int) -> DataFrame:
    """Build each language's dictionary from the words with the highest document frequency.

    The most frequent words go last, where matches are cheapest to encode.
    """
    words = map_texts(
        lambda texts: map(_extract_vocabulary, texts), pa.list_(pa.string()), "text"
    )
    frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.xxhash64("word"), "word"
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("filled", "word")), asc=False)
    return (
        examples.select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("filled", F.sum(F.octet_length("word") + 1).over(frequency_window))
        .filter(F.col("filled") - F.octet_length("word") <= dictionary_bytes)
        .groupBy("lang")
        .agg(F.array_join(sorted_words["word"], " "))
    )


def _iter_normalized_blocks(text: str) -> Iterator[bytes]:
    """Yield lowercased blocks without ASCII digits or punctuation, one space around each word."""
    for start in range(0, len(text), _BLOCK_CHARACTERS):
        block = text[start : start + _BLOCK_CHARACTERS].lower().encode()
        yield b" ".join([b"", *block.translate(_LETTERS_ONLY).split(), b""])


def _extract_vocabulary(text: str) -> list[bytes]:
    return list(
        {word for block in _iter_normalized_blocks(text) for word in block.split()}
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_CHARACTERS,
        dict_size=len(content),
        min_match=_MIN_MATCH,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
