"""Detection and masking of personally identifiable information (PII) in pure Spark SQL, without a shuffle.

For each PII type, a regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words adjust their score. The patterns avoid excessive backtracking and recursion on any input.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillcast.functions.columns import ColumnOrName, as_column
from rillcast.llm.expressions import index_range, let, prefix_scan, text_or_empty

MIN_SCORE = 0.5
_CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.35, 0.2
# Context words suggesting that a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "release",
    "serial",
    "sku",
    "tracking",
    "version",
)
# _CUT delimits matches. Any occurrence already in the text is first replaced with _STAND_IN.
_CUT, _STAND_IN = "\x01", "\x02"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    ``pattern`` is a Java regular expression. Every match must contain a character from the class ``needs``, so texts
    without one are skipped. ``score`` is the base score of a valid match, which a nearby ``context`` word boosts.
    """

    kind: str
    pattern: str
    needs: str
    is_valid: Callable[[Column], Column]
    score: float
    context: Sequence[str]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum of a non-empty string of digits."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int")
        return (
            F.when(index % 2 == 0, value)
            .when(value < 5, 2 * value)
            .otherwise(2 * value - 9)
        )

    weighted = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(weighted, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate the ISO 7064 mod-97 checksum of an IBAN containing only uppercase letters and digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    return let(
        F.replace(match, F.lit(" ")),
        lambda iban: F.length(iban).between(15, 34) & passes_mod_97(iban),
    )


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def _always_valid(match: Column) -> Column:
    return F.lit(True)


_PHONE_CONTEXT_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")

# The first four types reach MIN_SCORE regardless of context. The last two require a context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        _always_valid,
        0.9,
        ("contact", "e-mail", "email", "mail", "write"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "0-9",
        _is_ip,
        0.75,
        ("address", "client", "host", "ip", "server"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        "0-9",
        _is_card,
        0.8,
        ("amex", "card", "credit", "debit", "mastercard", "visa"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        _is_phone,
        0.75,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)\b",
        "0-9",
        _is_iban,
        0.85,
        ("account", "bank", "iban", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "0-9",
        _is_ssn,
        0.4,
        ("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"(?=[(2-9])(?<![0-9+(])(?<![0-9][\x20.-])"
        r"(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        "0-9",
        _always_valid,
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_pii_spans(
    text: ColumnOrName,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of (kind, start, end, score) structs, sorted by start and then by recognizer order.

    Offsets are zero-based code point indices, and the end is exclusive. Matches of each type are leftmost and
    non-overlapping; a match that fails validation is dropped and not retried. Spans of different types may overlap.
    """

    def find_spans(full_text: Column) -> Column:
        results = F.array(
            *(
                _find_candidate_matches(full_text, recognizer, rank)
                for rank, recognizer in enumerate(recognizers)
            )
        )
        matched = F.filter(results, lambda candidates: F.size(candidates.valid) > 0)
        spans = F.flatten(
            F.transform(
                matched, lambda candidates: _build_scored_spans(full_text, candidates)
            )
        )
        accepted = F.filter(spans, lambda span: span.score >= min_score)
        fields = ("kind", "start", "end", "score")
        return F.transform(
            F.sort_array(accepted),
            lambda span: F.struct(*(span[name].alias(name) for name in fields)),
        )

    char_class = "".join(dict.fromkeys(recognizer.needs for recognizer in recognizers))
    return F.when(
        as_column(text).rlike(f"[{char_class}]"), let(text_or_empty(text), find_spans)
    ).otherwise(F.array())


def mask_spans(text: ColumnOrName, spans: Column) -> Column:
    """Replace each span from :func:`find_pii_spans` with a placeholder such as ``<EMAIL>``, merging overlaps."""
    text = as_column(text)

    def build_masked_text(pii_spans: Column, max_ends: Column, utf32: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prefix = _substring_utf32(utf32, max_ends[i], span.start)
            return F.when(
                span.start >= max_ends[i],
                F.concat(prefix, F.lit("<"), F.upper(span.kind), F.lit(">")),
            )

        suffix = _decode_utf32(F.substr(utf32, 4 * F.element_at(max_ends, -1) + 1))
        return F.concat_ws("", F.transform(pii_spans, build_segment), suffix)

    def mask(pii_spans: Column) -> Column:
        max_ends = prefix_scan(pii_spans.end, F.greatest)
        encoded = F.encode(text_or_empty(text), "UTF-32")
        masked_text = let(
            max_ends,
            lambda ends: let(
                encoded, lambda utf32: build_masked_text(pii_spans, ends, utf32)
            ),
        )
        return F.when(F.size(pii_spans) > 0, masked_text).otherwise(text)

    return let(spans, mask)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace ``spans`` by applying :func:`find_pii_spans` to each row's ``text``. Null text has no spans."""
    return docs.withColumn("spans", find_pii_spans("text", recognizers, min_score))


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask PII in ``text``, preserving all rows and other columns. Null text and text without PII are unchanged."""
    return docs.withColumn(
        "text", mask_spans("text", find_pii_spans("text", recognizers, min_score))
    )


def _decode_utf32(utf32: Column) -> Column:
    # Prepend a space so that a leading U+FEFF is not interpreted as a byte order mark.
    return F.substr(
        F.decode(F.concat(F.encode(F.lit(" "), "UTF-32"), utf32), "UTF-32"), F.lit(2)
    )


def _substring_utf32(utf32: Column, start: Column, end: Column) -> Column:
    """Extract a substring from UTF-32 bytes. Slicing UTF-8 would take time linear in the offset."""
    return _decode_utf32(F.substr(utf32, 4 * start + 1, 4 * (end - start)))


def _build_keyword_pattern(words: Sequence[str]) -> Column:
    alternation = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
    return F.lit(rf"(?iU)\b(?:{alternation})\b")


def _find_candidate_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Split text into ``parts``, with matches at odd indices, and list the indices of the ``valid`` matches."""

    def build_candidates(parts: Column) -> Column:
        return F.struct(
            parts.alias("parts"),
            F.filter(
                index_range(F.size(parts)),
                lambda i: (i % 2 == 1) & recognizer.is_valid(parts[i]),
            ).alias("valid"),
            F.lit(rank).alias("rank"),
            F.lit(recognizer.kind).alias("kind"),
            F.lit(float(recognizer.score)).alias("score"),
            _build_keyword_pattern(recognizer.context).alias("context"),
        )

    delimited = F.regexp_replace(
        F.replace(text, F.lit(_CUT), F.lit(_STAND_IN)),
        recognizer.pattern,
        f"{_CUT}$0{_CUT}",
    )
    return F.when(
        text.rlike(f"[{recognizer.needs}]"),
        let(F.split(delimited, _CUT), build_candidates),
    )


def _build_scored_spans(text: Column, candidates: Column) -> Column:
    """Return the offsets and score of each valid match, as structs that sort by start and rank."""

    def compute_score(context: Column) -> Column:
        boost = F.rlike(context, candidates.context).cast("int") * _SUPPORT
        penalty = (
            F.rlike(context, _build_keyword_pattern(_NEGATIVE_CONTEXT_WORDS)).cast(
                "int"
            )
            * _DOUBT
        )
        return F.round(F.least(candidates.score + boost - penalty, F.lit(1.0)), 2)

    def build_span(utf32: Column, start: Column, end: Column) -> Column:
        left_context = _substring_utf32(
            utf32, F.greatest(start - _CONTEXT_CHARS, F.lit(0)), start
        )
        context = F.concat_ws(
            " ", left_context, _substring_utf32(utf32, end, end + _CONTEXT_CHARS)
        )
        return F.struct(
            start.alias("start"),
            candidates.rank.alias("rank"),
            end.alias("end"),
            candidates.kind.alias("kind"),
            let(context, compute_score).alias("score"),
        )

    def build_spans(utf32: Column) -> Column:
        starts = prefix_scan(
            F.transform(candidates.parts, lambda part: F.length(part)),
            lambda a, b: a + b,
        )
        return let(
            starts,
            lambda offsets: F.transform(
                candidates.valid,
                lambda i: build_span(utf32, offsets[i], offsets[i + 1]),
            ),
        )

    return let(F.encode(text, "UTF-32"), build_spans)
