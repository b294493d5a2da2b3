"""All addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import re
import time
from random import Random

import pytest

from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tickweir.llm import pii, queries


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    digits = extract_digits(text)[::-1]
    total = sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and total % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_spans_with_regex(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_scanner_matches_regex_reference_on_random_text():
    rng = Random(1)
    scanner = pii.PiiScanner()
    seen_kinds = set()
    fragments = [
        *"@@..--++  ()aZ_%0179é😀\n\x00٣",
        "255",
        "256",
        "00",
        "x.org",
        "1.2.3",
        "4111 1111",
    ]
    fragments += ["4111111111111111", "+1 (555) 010", "token="]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        spans = [span for span in scanner.spans(text) if span.kind in PATTERNS]
        assert spans == find_spans_with_regex(text), text
        seen_kinds.update(span.kind for span in spans)
    assert seen_kinds == set(PATTERNS)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("see https://example.org/p?user=ann.", "see <URL>."),
        ("ftp://ann:pw@example.org/x y", "<URL> y"),
        ("see https://example.org/docs.", None),
        ("IBAN: GB82 WEST 1234 5698 7654 32 NOW", "IBAN: <ACCOUNT> NOW"),
        ("IBAN: GB83 WEST 1234 5698 7654 32", None),
        ("Account No. 12-345678, please", "Account No. <ACCOUNT>, please"),
        ("on account 2024 was a good year for the account", None),
        ('api_key = "abc123def456" ok', 'api_key = "<SECRET>" ok'),
        ("the secret: friendship, a token 12345678, betoken=12345678x", None),
        ("+4915112345678@example.org at 10.0.0.1", "<EMAIL> at <IP>"),
    ],
)
def test_keyword_and_url_rules_mask_only_matching_values(text, masked):
    assert pii.PiiScanner().masked(text) == masked


@pytest.mark.parametrize(
    "unit", ["a", "a@", "1", "1.", "+1", "1 ", "token=", "iban A ", "http://"]
)
def test_scans_long_repetitive_text_in_linear_time(unit):
    start_time = time.process_time()
    pii.PiiScanner().spans(unit * 100_000 + "@.1.1.1")
    assert time.process_time() - start_time < 5


def test_report_covers_all_rows_including_edge_cases(spark, work, sample_dir):
    sample_df = queries.read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    rows = [
        *sample_df.collect(),
        (-1, None),
        (-2, ""),
        (None, "😀 a@b.c"),
        *[(-3, "1.2.3.4")] * 2,
    ]
    rows += [(-4, generate_text(300_000) + " 4111-1111-1111-1111")]
    with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        f"{work}/documents.parquet"
    )
    report = queries.personal_data(spark, work).collect()
    text_by_id = dict(rows)
    assert len(report) == len(rows)
    for row in report:
        spans = find_spans_with_regex(text_by_id[row.doc_id] or "")
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)


def test_redaction_preserves_clean_and_null_text(spark):
    docs_df = make_documents_df(spark, enumerate([None, "", "clean", "é a@b.c!"]))
    redacted_df = docs_df.select(pii.redact_pii("text"))
    assert [row[0] for row in redacted_df.collect()] == [
        None,
        "",
        "clean",
        "é <EMAIL>!",
    ]
