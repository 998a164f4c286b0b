"""Personal data (PII) detection and redaction using built-in Spark functions, without a shuffle.

A regex finds candidate spans, a validator confirms them, and context words adjust their score.
Emails, IP addresses, cards and international phone numbers score high enough to be reported in
any context. Patterns prone to false positives require a supporting context word.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.llm.corpus import read_documents, sanitize_text
from stampbook.llm.expressions import let, offsets, exclusive_scan

SPANS_TYPE = (
    "array<struct<start: int, priority: int, end: int, kind: string, score: double>>"
)
MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, 0.2
# Words suggesting that a match is placeholder data or a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = "example|sample|dummy|version|invoice|order|serial|isbn"
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    31: "MT",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    The leftmost non-overlapping matches of `pattern` that pass `valid` get the base `score`, which
    is boosted if a `supporting` word is nearby. Every match must contain the literal `marker`, or
    a digit if `marker` is None; texts without it are skipped.
    """

    kind: str
    pattern: str
    score: float
    supporting: str
    valid: Callable[[Column], Column] = lambda match: F.lit(True)
    marker: str | None = None


def passes_luhn(digits: Column) -> Column:
    def compute_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), compute_term)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate the ISO 7064 checksum, with country and check digits moved last and A-Z as 10-35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.translate(account, " ", ""), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    return F.when(
        F.length(_extract_digits(match)).between(14, 19),
        passes_luhn(_extract_digits(match)),
    )


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _iban_pattern() -> str:
    patterns = [
        f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ]
    return f"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{'|'.join(patterns)})(?![A-Za-z0-9])"


# The possessive quantifiers and lookbehinds don't change what matches. They prevent stack overflows
# and quadratic backtracking in Java's regex engine on very long runs of digits or letters.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        supporting="e-?mail|contact|courriel|correo",
        marker="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.7,
        supporting="ip|host|client|login|address",
        valid=_is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        score=0.8,
        supporting="card|visa|mastercard|amex|karte|carte|tarjeta",
        valid=_is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.7,
        supporting="phone|call|tel|mobile|fax|telefon|téléphone|teléfono",
        valid=lambda match: F.length(_extract_digits(match)).between(10, 15),
        marker="+",
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        score=0.8,
        supporting="iban|account|bank|konto|compte|cuenta",
        valid=passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.4,
        supporting="ssn|social security",
        valid=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9] .)"
        r"[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{4}(?![ .-]?[0-9])",
        score=0.3,
        supporting="phone|call|tel|mobile|fax|telefon|téléphone|teléfono",
    ),
)
ALWAYS_REPORTED = ("email", "ip", "card", "phone")


def find_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a `spans` column listing the PII found in each row's full `text`.

    A span has a `kind`, a `score`, and zero-based `start` and exclusive `end` code point offsets.
    Spans are sorted by start, then by recognizer order (`priority`); spans of different kinds may
    overlap. Null or empty texts have no spans. Duplicate rows are preserved, empty input returns
    no rows, and an existing `spans` column is overwritten.
    """
    spans = let(
        sanitize_text(), lambda text: _detect_spans(text, min_score, recognizers)
    )
    return docs.withColumn("spans", spans)


def redact(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII span in `text` with a label for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and labeled with the first span's kind. Nulls and texts without
    spans are unchanged. All rows and columns are preserved.
    """

    def redact_text(text: Column) -> Column:
        return let(
            _detect_spans(text, min_score, recognizers),
            lambda spans: F.when(F.size(spans) > 0, _redact_spans(text, spans)),
        )

    return docs.withColumn(
        "text", F.coalesce(let(sanitize_text(), redact_text), "text")
    )


def _detect_spans(
    text: Column, min_score: float, recognizers: Sequence[Recognizer]
) -> Column:
    def apply_recognizers(has_digit: Column) -> Column:
        spans_by_kind = [
            F.when(
                text.contains(recognizer.marker) if recognizer.marker else has_digit,
                _score_valid_matches(text, recognizer, priority),
            )
            for priority, recognizer in enumerate(recognizers)
        ]
        return F.concat(
            *[F.coalesce(spans, F.array().cast(SPANS_TYPE)) for spans in spans_by_kind]
        )

    spans = let(text.rlike("[0-9]"), apply_recognizers)
    return F.sort_array(F.filter(spans, lambda span: span["score"] >= min_score))


def _score_valid_matches(text: Column, recognizer: Recognizer, priority: int) -> Column:
    """Return one recognizer's scored spans, with a null element for each invalid match.

    The result is null if nothing matches. Spark returns only the matches and the gaps between
    them, so offsets are derived from their lengths.
    """

    def build_span(
        match: Column, before: Column, after: Column, offset: Column
    ) -> Column:
        start = offset + F.length(before)
        fields = F.struct(
            start.alias("start"),
            F.lit(priority).alias("priority"),
            (start + F.length(match)).alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            _score(recognizer, before, after).alias("score"),
        )
        return F.when(recognizer.valid(match), fields)

    def locate_spans(matches: Column, gaps: Column) -> Column:
        strides = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            offsets(strides),
            lambda offset, i: build_span(matches[i], gaps[i], gaps[i + 1], offset),
        )

    def locate_if_matched(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        return F.when(
            F.size(matches) > 0,
            let(gaps, lambda bound_gaps: locate_spans(matches, bound_gaps)),
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_if_matched
    )


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context_chars = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(before, context_chars), F.left(after, context_chars)
    )

    def in_context(words: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

    score = (
        recognizer.score
        + SUPPORT * in_context(recognizer.supporting)
        - DOUBT * in_context(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(score, F.lit(1.0)), 2)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with labels, slicing the text as UTF-32 for constant-time offset lookups."""

    def build_segment(utf32: Column, prev_end: Column, i: Column) -> Column:
        span = spans[i]
        label = F.when(span["start"] >= prev_end, F.format_string("[%S]", span["kind"]))
        start = F.greatest(prev_end, span["end"]) * 4
        stop = F.coalesce(F.get(spans, i + 1)["start"] * 4, F.length(utf32))
        # The decoder strips one leading byte order mark, so prepend one to preserve the text's own.
        with_bom = F.concat(
            F.unhex(F.lit("0000FEFF")), utf32.substr(start + 1, stop - start)
        )
        return F.concat_ws("", label, F.decode(with_bom, "UTF-32"))

    prev_ends = exclusive_scan(F.transform(spans, lambda span: span["end"]), F.greatest)
    segments = let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(
            prev_ends, lambda prev_end, i: build_segment(utf32, prev_end, i)
        ),
    )
    return F.concat(F.left(text, spans[0]["start"]), F.array_join(segments, ""))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans as `kind:start:end`, with counts and a hash of the main kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ALWAYS_REPORTED
        ],
        F.sha2(format_spans(filter_spans(*ALWAYS_REPORTED)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
