"""Detect personal data (PII) using regex matching, checksum validation and context-word scoring.

Runs in a single pass over the texts with no shuffle. Arrow's linear-time regex matcher prefilters each
batch, and spans are extracted only from the texts that match a pattern.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from indicator_mart.llm.corpus import document_id, text_or_empty

CONTEXT_CHARACTERS = 48
CONTEXT_STEP = 0.25
MIN_SCORE = 0.5
# At the default MIN_SCORE, a STRONG match is kept regardless of context, and a WEAK one needs a supporting word.
STRONG, PLAIN, WEAK = 0.75, 0.5, 0.25

# Maps each IBAN length to the country codes that use it.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "AD CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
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


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detects one type of PII. ``pattern`` must behave identically in RE2 and in ``re`` with ASCII mode.

    Where ``pattern`` does not match, any match of ``skip`` is consumed and ignored. This keeps the search
    linear when a pattern starts with a repetition that would otherwise be retried at every character.
    """

    kind: str
    pattern: str
    score: float
    supporting: Sequence[str]
    opposing: Sequence[str] = ()
    confirms: Callable[[str], bool] = bool
    skip: str = "(?!)"

    def spans(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each leftmost, non-overlapping match that passes validation."""
        for match in re.finditer(f"({self.pattern})|{self.skip}", text, re.ASCII):
            if match[1] and self.confirms(match[1]):
                start, end = match.span()
                context = f"{text[max(start - CONTEXT_CHARACTERS, 0) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
                words = set(re.findall(r"[^\W\d_]+", context.lower()))
                adjustment = bool(words.intersection(self.supporting)) - bool(
                    words.intersection(self.opposing)
                )
                yield Span(
                    self.kind,
                    start,
                    end,
                    min(max(self.score + adjustment * CONTEXT_STEP, 0.0), 1.0),
                )


def passes_luhn(number: str) -> bool:
    """Return whether a card number has 13 to 19 digits and a valid Luhn check digit."""
    digits = _digits(number)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits))
        % 10
        == 0
    )


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has valid check digits (ISO 7064)."""
    iban = account.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def passes_mod_11(number: str) -> bool:
    """Return whether a Brazilian taxpayer number (CPF) has valid check digits and is not one repeated digit."""
    digits = [int(digit) for digit in _digits(number)]
    expected = [
        sum(digit * (end + 1 - i) for i, digit in enumerate(digits[:end]))
        * 10
        % 11
        % 10
        for end in (9, 10)
    ]
    return expected == digits[9:] and len(set(digits)) > 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_phone_number(number: str) -> bool:
    return 9 <= len(_digits(number)) <= 15


def _is_local_phone_number(number: str) -> bool:
    return bool(re.fullmatch(r"\(?[0-9]{2,4}[) .-]+[0-9]{3,5}[ .-][0-9]{4}", number))


def _is_social_security_number(number: str) -> bool:
    area, group, serial = map(int, number.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _iban_pattern() -> str:
    patterns = (
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_LENGTHS.items()
    )
    return rf"\b(?:{'|'.join(patterns)})\b"


_PHONE_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "telefone",
    "telephone",
    "teléfono",
    "téléphone",
)
_ITEM_WORDS = ("invoice", "isbn", "order", "part", "serial", "sku", "tracking")

RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        STRONG,
        supporting=(
            "contact",
            "correo",
            "courriel",
            "email",
            "kontakt",
            "mail",
            "mailto",
        ),
        opposing=("git", "scp", "ssh"),
        skip=r"[A-Za-z0-9._%+-]+",
    ),
    Recognizer(
        "ip",
        r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        STRONG,
        supporting=("address", "client", "host", "ip", "login", "server"),
        opposing=("build", "release", "section", "version"),
        confirms=_is_ip_address,
        skip="[0-9]+",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])+",
        STRONG,
        supporting=(
            "amex",
            "card",
            "carte",
            "cartão",
            "credit",
            "debit",
            "karte",
            "mastercard",
            "tarjeta",
            "visa",
        ),
        opposing=_ITEM_WORDS,
        confirms=passes_luhn,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        STRONG,
        _PHONE_WORDS,
        _ITEM_WORDS,
        _is_phone_number,
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        STRONG,
        supporting=(
            "account",
            "bank",
            "compte",
            "conta",
            "cuenta",
            "iban",
            "konto",
            "transfer",
        ),
        confirms=passes_mod_97,
    ),
    Recognizer(
        "cpf",
        r"\b[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\b",
        PLAIN,
        ("cpf",),
        _ITEM_WORDS,
        passes_mod_11,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        WEAK,
        ("security", "ssn"),
        _ITEM_WORDS,
        _is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?:\([0-9]+\) ?|\b)[0-9]+(?:[ .-][0-9]+)+",
        WEAK,
        _PHONE_WORDS,
        _ITEM_WORDS,
        confirms=_is_local_phone_number,
        skip=r"\+[0-9][\x20().0-9-]+",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return one (doc_id, spans) row per input row, with spans ordered by recognizer, then by start offset.

    Spans of different kinds may overlap. Texts are never truncated, and empty or null text has no spans.
    Rows are processed independently, so duplicate rows and null IDs are preserved.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(find_spans(texts, recognizers, min_score), _SPANS_TYPE)

    return docs.select(document_id(), detect_spans(text_or_empty()).alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``. Null texts stay null.

    Overlapping spans are merged into one placeholder, labelled with the kind of the span that starts first.
    """

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = find_spans(texts, recognizers, min_score)
        return pa.array(
            (_redact(text.as_py(), spans) for text, spans in zip(texts, spans_by_row)),
            pa.string(),
        )

    return docs.withColumn("text", redact_batch(F.col("text").cast("string")))


def find_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    """Return the spans in each text that score at least ``min_score``."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.pattern)
        ).to_pylist():
            spans_by_row[row] += (
                span
                for span in recognizer.spans(texts[row].as_py())
                if span.score >= min_score
            )
    return spans_by_row


def _redact(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
