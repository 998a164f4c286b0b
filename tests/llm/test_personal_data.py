"""All addresses and numbers in these tests are synthetic or published test values."""

import random
import re
from hashlib import sha256

import pytest

from stampbook.llm.personal_data import find_personal_data, personal_data_report, redact
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import collect_rows, get_physical_plan


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_card(match: str) -> bool:
    reversed_digits = extract_digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii_spans(texts: list, **options) -> list[list[dict]]:
    rows_by_id = by_id(find_personal_data(make_documents(texts), **options))
    return [rows_by_id[id]["spans"] for id in range(len(texts))]


def test_core_pii_types_match_reference_on_random_texts():
    fragments = "a@b.c|@|.|_|-| |+|1|25|256|1.2.3.4|4111 1111 1111 1111|+1 (555) 010-9999|😀|x|\n|0"
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments.split("|"), k=12)) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "99999999999999999999.1.1.1 0000000000001.2.3.4",
    ]
    for text, spans in zip(texts, detect_pii_spans(texts)):
        core_spans = [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] in REFERENCE_PII_RULES
        ]
        assert core_spans == reference_spans(text), text


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "pay DE89 3704 0044 0532 0130 00 NOW",
            [("iban", "DE89 3704 0044 0532 0130 00", 0.8)],
        ),
        ("IBAN GB82WEST12345698765432.", [("iban", "GB82WEST12345698765432", 1.0)]),
        ("pay GB83WEST12345698765432", []),
        ("4111111111111112", []),
        ("Visa: 4111111111111111", [("card", "4111111111111111", 1.0)]),
        ("4111111111111111 is an invoice", [("card", "4111111111111111", 0.6)]),
        ("version 1.2.3.4", [("ip", "1.2.3.4", 0.5)]),
        ("SSN 078-05-1120", [("ssn", "078-05-1120", 0.7)]),
        ("SSN 666-05-1120", []),
        ("ssn" + " " * 50 + "078-05-1120", []),
        ("call (555) 010-9999", [("local_phone", "(555) 010-9999", 0.6)]),
        ("call +1 (555) 010-9999", [("phone", "+1 (555) 010-9999", 1.0)]),
        ("part 555-010-9999", []),
    ],
)
def test_spans_are_validated_by_checksum_and_scored_by_context(text, expected):
    (spans,) = detect_pii_spans([text])
    assert [
        (s["kind"], text[s["start"] : s["end"]], s["score"]) for s in spans
    ] == expected


def test_min_score_filters_low_confidence_spans():
    spans_per_doc = detect_pii_spans(["version 1.2.3.4", "host 1.2.3.4"], min_score=0.6)
    assert [len(spans) for spans in spans_per_doc] == [0, 1]


def test_handles_long_character_runs_and_many_spans():
    dense_pii_text = "é a@b.cd 10.0.0.1 " * 20_000
    texts = [
        "7" * 500_000,
        "1 " * 200_000,
        "a" * 500_000 + " @",
        "x@" + "b." * 200_000 + "c",
        dense_pii_text,
    ]
    assert [len(spans) for spans in detect_pii_spans(texts)] == [0, 0, 0, 1, 40_000]
    assert collect_rows(redact(make_documents([dense_pii_text])), "text") == [
        ("é [EMAIL] [IP] " * 20_000,)
    ]


def test_redact_merges_overlapping_spans_and_preserves_other_text():
    cases = {
        "😀 a@b.cd\ufeff and 10.0.0.1": "😀 [EMAIL]\ufeff and [IP]",
        "x1.2.3.4y5.6.7.8@b.cd!": "[EMAIL]!",
        "(+1 555 010 9999x@b.cd)": "([PHONE])",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    assert collect_rows(redact(make_documents(cases)), "text") == [
        (text,) for text in cases.values()
    ]


def test_handles_duplicates_column_conflicts_and_empty_input():
    duplicated_df = add_conflicting_columns(
        make_documents(["a@b.cd"]).union(make_documents(["a@b.cd"])), "spans"
    )
    assert (
        collect_rows(find_personal_data(duplicated_df), "spans.kind", "key")
        == [(["email"], "clash")] * 2
    )
    assert (
        collect_rows(redact(duplicated_df), "text", "spans")
        == [("[EMAIL]", "clash")] * 2
    )
    assert (
        redact(make_documents([])).collect()
        == find_personal_data(make_documents([])).collect()
        == []
    )


def test_report_matches_reference_and_uses_no_python_udfs(spark, medium):
    report_df = personal_data_report(spark, medium)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report_df))
    report_by_id = by_id(report_df)
    for row in read_table_rows(medium, "documents"):
        spans, report_row = reference_spans(row["text"]), report_by_id.pop(
            row["doc_id"]
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert report_row["base_sha256"] == sha256(serialized.encode()).hexdigest()
        assert report_row["spans"] == serialized
        assert [report_row[f"n_{kind}"] for kind in REFERENCE_PII_RULES] == [
            serialized.count(kind) for kind in REFERENCE_PII_RULES
        ]
    assert not report_by_id
