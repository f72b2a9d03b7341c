"""Detect and mask PII using regex matching, validation and context-based confidence scoring."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.corpus import apply_text_udf, sanitize_text

Span = tuple[int, int]

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)
_CONTEXT_CHARACTERS = 40
_CONTEXT_WEIGHT = 0.35
# Words suggesting that a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build commit invoice isbn order release serial sku tracking version".split()
)

_WORD = re.compile(r"[^\W\d_]+")
_DIGIT = re.compile(r"[0-9]")
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
# Matches the first digit of a number. Putting the digit before the lookbehind lets the regex engine skip ahead quickly.
_LEADING_DIGIT = r"[0-9](?<![\w+][0-9])"


def _extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in _DIGIT.findall(text)]


def passes_luhn(text: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    reversed_digits = _extract_digits(text)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


def passes_mod_97(text: str) -> bool:
    """Return whether an IBAN has a plausible length and a valid mod-97 checksum."""
    iban = text.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def passes_mod_11(text: str) -> bool:
    """Return whether ten digits pass the NHS number mod-11 checksum (weights 10 down to 1)."""
    return (
        sum(
            digit * weight
            for digit, weight in zip(_extract_digits(text), range(10, 0, -1))
        )
        % 11
        == 0
    )


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_ipv6(text: str) -> bool:
    try:
        return not ipaddress.IPv6Address(text).is_unspecified
    except ValueError:
        return False


def _matches(pattern: str) -> Callable[[str], Iterator[Span]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[Span]:
    """Yield the spans of leftmost email matches. Searching from the `@` avoids quadratic time on long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_iban_candidates(text: str) -> Iterator[Span]:
    """Yield IBAN candidates with and without trailing groups, since a match may include a following uppercase word."""
    for match in re.finditer(
        r"[0-9](?<=\b[A-Z]{2}[0-9])[0-9](?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        text,
    ):
        for end in range(match.end(), match.start(), -1):
            if end == match.end() or text[end] == " ":
                yield match.start() - 2, end


@dataclass(frozen=True)
class Recognizer:
    """Candidate matcher, validator and base score for one PII type. `context` lists words that boost the score."""

    kind: str
    propose: Callable[[str], Iterator[Span]]
    confirm: Callable[[str], bool]
    score: float
    context: str


# Matches from these recognizers are reported regardless of score.
BASE_RECOGNIZERS = (
    Recognizer("email", _find_emails, bool, 0.9, "contact email mail write"),
    Recognizer(
        "ip",
        _matches(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
        lambda text: all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in text.split(".")
        ),
        0.6,
        "address client host ip server",
    ),
    Recognizer(
        "card",
        _matches(r"[0-9](?:[ -]?[0-9]+)+"),
        lambda text: 14 <= len(_DIGIT.findall(text)) <= 19 and passes_luhn(text),
        0.7,
        "amex card credit debit mastercard payment visa",
    ),
    Recognizer(
        "phone",
        _matches(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 10 <= len(_DIGIT.findall(text)) <= 15,
        0.7,
        "call cell fax mobile phone tel telephone",
    ),
)

# Matches from these recognizers are reported only if they meet the score threshold and overlap no earlier detection.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban", _find_iban_candidates, passes_mod_97, 0.85, "account bank iban transfer"
    ),
    Recognizer(
        "card_in_list",
        _matches(
            _LEADING_DIGIT
            + r"(?:[0-9]{13,18}|[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b"
        ),
        passes_luhn,
        0.55,
        "amex card cards credit debit mastercard payment visa",
    ),
    Recognizer(
        "ssn",
        _matches(_LEADING_DIGIT + r"[0-9]{2}-[0-9]{2}-[0-9]{4}\b"),
        _is_social_security_number,
        0.5,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "nhs_number",
        _matches(_LEADING_DIGIT + r"[0-9]{2} ?[0-9]{3} ?[0-9]{4}\b"),
        passes_mod_11,
        0.3,
        "nhs patient",
    ),
    Recognizer(
        "local_phone",
        _matches(r"[(0-9](?<![\w+].)[0-9]{2,4}(?:\) ?|[ .-])[0-9]{3,4}[ .-][0-9]{4}\b"),
        lambda text: 10 <= len(_extract_digits(text)) <= 11,
        0.3,
        "call cell fax mobile phone tel telephone",
    ),
    Recognizer(
        "ipv6",
        _matches(r"[23](?<![\w:].)[0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){1,7}\b"),
        _is_ipv6,
        0.6,
        "address client host ip ipv server",
    ),
)

BASE_KINDS = tuple(recognizer.kind for recognizer in BASE_RECOGNIZERS)


def _scored(recognizer: Recognizer, text: str) -> Iterator[tuple[str, int, int, float]]:
    for start, end in recognizer.propose(text):
        if recognizer.confirm(text[start:end]):
            context = f"{text[max(0, start - _CONTEXT_CHARACTERS) : start]} {text[end : end + _CONTEXT_CHARACTERS]}"
            context_words = set(_WORD.findall(context.lower()))
            polarity = context_words.isdisjoint(
                _NEGATIVE_CONTEXT_WORDS
            ) - context_words.isdisjoint(recognizer.context.split())
            yield recognizer.kind, start, end, round(
                min(1.0, max(0.0, recognizer.score + polarity * _CONTEXT_WEIGHT)), 2
            )


def _detect_pii_spans(text: str, min_score: float) -> list[tuple[str, int, int, float]]:
    if not _DIGIT.search(text):
        return list(_scored(BASE_RECOGNIZERS[0], text))
    spans = [
        span for recognizer in BASE_RECOGNIZERS for span in _scored(recognizer, text)
    ]
    covered = bytearray(len(text))
    for _, start, end, _ in spans:
        covered[start:end] = b"\1" * (end - start)
    for recognizer in EXTRA_RECOGNIZERS:
        for kind, start, end, score in _scored(recognizer, text):
            if score >= min_score and not any(covered[start:end]):
                covered[start:end] = b"\1" * (end - start)
                spans.append((kind, start, end, score))
    return sorted(spans, key=lambda span: span[1])


def _redact_pii(text: str, min_score: float) -> str | None:
    """Return the text with PII replaced by placeholders, or None if no PII is found."""
    parts, cursor = [], 0
    for kind, start, end, _ in _detect_pii_spans(text, min_score):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


def find_pii(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a `spans` column of detected PII: `kind`, `start` and exclusive `end` (in code points), and `score`.

    Spans are sorted by start offset, then by recognizer order. Matches of each base kind are leftmost and
    non-overlapping, and a match that fails validation is not retried with a shorter span. Other kinds must score
    at least `min_score`. Null and empty texts produce an empty array.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_detect_pii_spans(text, min_score) for text in texts.to_pylist()],
            _SPANS_TYPE,
        )

    spans_type = (
        "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
    )
    return docs.withColumn(
        "spans", apply_text_udf(detect_batch, spans_type, sanitize_text())
    )


def mask_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Replace the PII that `find_pii` detects in `text` with placeholders such as `[EMAIL]`.

    Overlapping spans share the first span's placeholder. Texts without PII, including nulls, are left unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_pii(text, min_score) for text in texts.to_pylist()], pa.string()
        )

    return docs.withColumn(
        "text",
        F.coalesce(apply_text_udf(redact_batch, "string", sanitize_text()), "text"),
    )
