import pytest

from tests.llm.corpus import generate_text
from tickweir.llm import texts


def shingles(text, width=3):
    return texts.sorted_unique(texts.iter_shingle_hashes(text, width)).tolist()


@pytest.mark.parametrize("width", [1, 3, 5])
@pytest.mark.parametrize(
    "text", [generate_text(300), "a" * 50 + " " * 50 + "b", "one", " ", ""]
)
def test_chunking_does_not_change_shingles(monkeypatch, text, width):
    expected = shingles(text, width)
    monkeypatch.setattr(texts, "PART_SIZE", 7)
    assert shingles(text, width) == expected


def test_normalizes_only_ascii_case_and_whitespace():
    assert shingles("A\tB\x0b\r\nC ") == shingles("a b c")
    assert shingles("É b c") != shingles("é b c")
    assert len(shingles("a\xa0b\x1cc d e")) == 1


def test_reordered_and_short_texts_have_distinct_shingles():
    variants = ["a b c", "a c b", "c b a", "a b", "b a", "ab", "a a", "a"]
    assert len({tuple(shingles(text)) for text in variants}) == len(variants)
