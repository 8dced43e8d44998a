"""PII detection and redaction using regex patterns, validators and context keyword scoring.

Detection is a single Spark expression over the text, so no shuffle is required. The patterns are
possessive and anchored at the start of a character run, which keeps matching linear and avoids
stack overflows even on megabytes of digits or letters.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3

# Space-separated country codes, keyed by IBAN length.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type. Its matches are leftmost and non-overlapping."""

    kind: str
    pattern: str
    # Prefilter: the body of a character class found in every match. Texts with no cue are skipped.
    cue: str
    confirms: Callable[[Column], Column]
    score: float
    # Context keywords that raise (supporting) or lower (opposing) the score by CONTEXT_WEIGHT.
    supporting: str
    opposing: str
    min_score: float = 0.0


def passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    return _array_sum(F.transform(_numbers(F.reverse(digits)), luhn_term)) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate the ISO 7064 checksum, moving the first four characters last, with A-Z as 10-35."""
    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(.{4})(.*)$", "$2$1")

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(_numbers(rotated), F.lit(0), update_remainder) == 1


def _is_card_number(match: Column) -> Column:
    digits = _extract_digits(match)
    return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(
        False
    )


def _is_routing_number(match: Column) -> Column:
    weighted = F.transform(
        _numbers(match), lambda digit, i: digit * F.lit([3, 7, 1])[i % 3]
    )
    return _array_sum(weighted) % 10 == 0


def _build_iban_pattern() -> str:
    alternatives = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return rf"(?=[A-Z]{{2}}[0-9])(?<!\w)(?:{'|'.join(alternatives)})(?!\w)"


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cue="@",
        confirms=F.isnotnull,
        score=0.7,
        supporting="contact email e-mail mail mailto reply write",
        opposing="git scp ssh",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cue="0-9",
        confirms=lambda match: F.forall(
            F.split(match, r"\."), lambda n: n.cast("double") <= 255
        ),
        score=0.6,
        supporting="address client host ip login server",
        opposing="build chapter release section version",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cue="0-9",
        confirms=_is_card_number,
        score=0.7,
        supporting="amex card carte credit debit karte mastercard tarjeta visa",
        opposing="imei invoice order serial tracking",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cue="+",
        confirms=lambda match: F.length(_extract_digits(match)).between(10, 15),
        score=0.6,
        supporting="call fax mobile phone tel telefon teléfono téléphone",
        opposing="balance sum total",
    ),
    Recognizer(
        "iban",
        _build_iban_pattern(),
        cue="0-9",
        confirms=passes_mod_97,
        score=0.7,
        supporting="account bank compte cuenta iban konto transfer",
        opposing="serial tracking",
    ),
    # SSNs and routing numbers resemble ordinary numbers, so they require a supporting keyword.
    Recognizer(
        "ssn",
        r"(?=[0-9])(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        cue="0-9",
        confirms=lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000$"),
        score=0.3,
        supporting="security social ssn taxpayer",
        opposing="order part serial",
        min_score=0.5,
    ),
    Recognizer(
        "routing",
        r"(?=[0-9])(?<![\w-])[0-9]{9}(?![\w-])",
        cue="0-9",
        confirms=_is_routing_number,
        score=0.3,
        supporting="aba routing",
        opposing="order part serial",
        min_score=0.5,
    ),
)


def find_pii(text: Column, recognizers: Sequence[Recognizer] = RECOGNIZERS) -> Column:
    """Return PII spans ``(kind, start, end, score)``, sorted by start and then recognizer order.

    Offsets are zero-based code point positions, and the end is exclusive. Spans of different kinds
    may overlap. A match that fails validation is dropped entirely. Null and empty texts have no
    spans. Each text is loaded fully into memory. Rows are processed independently, so duplicate
    rows get the same spans, empty input gives empty output, and other columns are ignored.
    """
    all_spans = F.concat(
        *(
            _find_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    fields = ("kind", "start", "end", "score")
    spans = F.transform(
        F.sort_array(all_spans), lambda s: F.struct(*(s[f].alias(f) for f in fields))
    )
    cues = "".join(sorted({recognizer.cue for recognizer in recognizers}))
    return F.when(text.rlike(f"[{cues}]"), spans).otherwise(F.array())


def redact(text: Column, spans: Column) -> Column:
    """Replace the spans from `find_pii` with tags such as ``<EMAIL>``. Null text stays null.

    Overlapping spans are merged and use the first span's tag.
    """

    def replace_spans(spans: Column, utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so code points can be indexed without scanning. Prepending a
            # BOM prevents a leading U+FEFF in the slice from being consumed as one.
            segment = F.substring(utf32_bytes, start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), segment), "UTF-32")

        def render_gap_and_tag(span: Column, i: Column) -> Column:
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            is_disjoint = span["start"] >= max_ends[i]
            return F.when(
                is_disjoint, F.concat(slice_text(max_ends[i], span["start"]), tag)
            )

        trailing_text = slice_text(
            F.element_at(max_ends, -1), (F.length(utf32_bytes) / 4).cast("int")
        )
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_tag), ""), trailing_text
        )

    def apply_redaction(spans: Column) -> Column:
        running_max_ends = _prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)
        redacted = _evaluate_once(
            F.encode(text, "UTF-32"),
            lambda utf32_bytes: _evaluate_once(
                running_max_ends,
                lambda max_ends: replace_spans(spans, utf32_bytes, max_ends),
            ),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return _evaluate_once(spans, apply_redaction)


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Find one recognizer's spans, computing offsets from cumulative gap and match lengths."""

    def score_matches(gaps: Column, matches: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            fields = F.struct(
                (ends[i] - F.length(match)).alias("start"),
                F.lit(rank).alias("rank"),
                ends[i].alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_match(gaps[i], gaps[i + 1], recognizer).alias("score"),
            )
            return F.when(recognizer.confirms(match), fields)

        return F.filter(
            F.transform(matches, build_span),
            lambda s: s["score"] >= recognizer.min_score,
        )

    def locate_matches(gaps: Column, matches: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return _evaluate_once(
            _prefix_scan(lengths, lambda a, b: a + b),
            lambda ends: score_matches(gaps, matches, ends),
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = _evaluate_once(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(gaps, matches),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _score_match(before: Column, after: Column, recognizer: Recognizer) -> Column:
    """Score a match using up to CONTEXT_CHARACTERS per side, stopping at a same-kind match."""
    width = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(" ", F.right(before, width), F.left(after, width))

    def contains_any(keywords: str) -> Column:
        if not keywords:
            return F.lit(0)
        return context.rlike(rf"(?iU)\b(?:{'|'.join(keywords.split())})\b").cast("int")

    evidence = contains_any(recognizer.supporting) - contains_any(recognizer.opposing)
    score = F.round(recognizer.score + CONTEXT_WEIGHT * evidence, 6)
    return F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it inside its own lambdas."""
    return F.transform(F.array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of a non-empty array by doubling, as appending is quadratic."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, scan_step
        )

    return _evaluate_once(values, scan)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _numbers(characters: Column) -> Column:
    return F.transform(
        F.split(characters, ""), lambda digit: F.conv(digit, 36, 10).cast("int")
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)
