"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import re
from hashlib import sha256
from random import Random

from tests.building import multiset, collect_row_counts
from tests.llm.texts import (
    documents,
    preserves_colliding_columns,
    edge_case_rows,
    with_colliding_columns,
)
from wardlight.llm.personal_data import BASE_KINDS, find_pii, mask_personal_data
from wardlight.llm.queries import load, personal_data_spans

CARD_NUMBER = "4111111111111111"


def is_valid_card_number(digits):
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
    )
    return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: is_valid_card_number(re.sub(r"\D", "", text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(re.sub(r"\D", "", text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(spark):
    rng = Random(0)
    fragments = [
        *"@@..--  +(_a\n\U0001f600٣",
        "0",
        "0000255",
        "256",
        "1.2",
        "b.c",
        "a@b.c",
        "+1 555 010 0199",
        CARD_NUMBER,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    for row in find_pii(documents(spark, texts)).collect():
        assert [
            span[:3] for span in row.spans if span.kind in BASE_KINDS
        ] == reference_spans(row.text)


def test_detection_uses_checksums_and_context_words(spark):
    expected = {
        "IBAN GB82 WEST 1234 5698 7654 32": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 1.0)
        ],
        "BE68 5390 0754 7034 EUR": [("iban", "BE68 5390 0754 7034", 0.85)],
        "GB83 WEST 1234 5698 7654 32": [],
        f"{CARD_NUMBER} {CARD_NUMBER}": [("card_in_list", CARD_NUMBER, 0.55)] * 2,
        f"serial {CARD_NUMBER}": [("card", CARD_NUMBER, 0.35)],
        f"Visa {CARD_NUMBER}": [("card", CARD_NUMBER, 1.0)],
        "Visa 4111111111111112": [],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.85)],
        "order 123-45-6789": [],
        "SSN 666-45-6789": [],
        "NHS 943 476 5919": [("nhs_number", "943 476 5919", 0.65)],
        "943 476 5919": [],
        "call (555) 010-0199": [("local_phone", "(555) 010-0199", 0.65)],
        "at 2001:db8::1 on 2024:10:11": [("ipv6", "2001:db8::1", 0.6)],
    }
    actual = find_pii(documents(spark, expected)).collect()
    assert {
        row.text: [
            (kind, row.text[start:end], score) for kind, start, end, score in row.spans
        ]
        for row in actual
    } == expected


def test_masking_merges_overlapping_spans_and_preserves_edge_case_rows(spark):
    long_texts = ["a" * 500_000 + "@", "@a.b " * 50_000, "+1" + " " * 500_000]
    long_texts += ["1" * 500_000, "1 " * 200_000, "9" * 9000 + ".1.1.1"]
    rows = [*edge_case_rows(), *enumerate(long_texts)]
    docs = with_colliding_columns(
        documents(spark, [*rows, (7, "é x@10.0.0.1, +1 555 010 0199.")])
    )
    masked = mask_personal_data(docs).collect()
    assert multiset(*(row[:2] for row in masked)) == multiset(
        *rows, (7, "é [EMAIL], [PHONE].")
    ) and preserves_colliding_columns(masked)
    assert find_pii(docs).filter("size(spans) = 0").count() == len(rows)
    assert find_pii(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, medium_dir):
    def summarize_spans(text):
        spans = reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            *(sum(span[0] == kind for span in spans) for kind in REFERENCE_RECOGNIZERS),
            sha256(serialized.encode()).hexdigest(),
        )

    expected = [
        (row.doc_id, *summarize_spans(row.text))
        for row in load(spark, medium_dir, "documents").collect()
    ]
    assert collect_row_counts(
        personal_data_spans(spark, medium_dir).drop("spans")
    ) == multiset(*expected)
