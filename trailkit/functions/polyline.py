"""Track text parsing and the ordered track verdict rules.

A track is JSON text ``[[lon, lat], ...]`` with one fix every 15 seconds.
Spark's ``from_json`` is more lenient than a strict JSON reader: it ignores
text after the first complete value, reads quoted ``"NaN"`` and ``+INF`` as
numbers and accepts ragged rows or null fixes. The checks below close those
gaps with cheap string tests, so a track counts as well formed only when it is
one JSON array of equally wide numeric fixes followed by white space at most.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailkit.functions.geo import DEFAULT_BOX, Box, fix_in_box

TRACK_SCHEMA = "array<array<double>>"

# Verdict reasons, in rule order.
EMPTY = "empty"
MALFORMED = "malformed"
TOO_SHORT = "too_short"
TOO_LONG = "too_long"
OUT_OF_BOUNDS = "out_of_bounds"
VALID = "valid"
REASONS = [VALID, EMPTY, MALFORMED, TOO_SHORT, TOO_LONG, OUT_OF_BOUNDS]

MIN_POINTS = 8
MAX_POINTS = 480

# JSON texts that are false in a boolean test: empty array, empty object,
# null, false, the empty string literal and zero.
_EMPTY_JSON = r'^\s*(\[\s*\]|\{\s*\}|null|false|""|-?0(\.0+)?([eE][+-]?[0-9]+)?)\s*$'
# Characters of numbers and separators; removing them from a numeric array
# leaves only its brackets and the words NaN, Infinity and null.
_NUMBER_CHARS = "0123456789.,eE+- \t\n\r"
# What may remain of the words once brackets are removed too.
_ONLY_WORDS = r"^(NaN|Infinity|null)*$"
# A plus sign is only allowed in an exponent.
_LOOSE_PLUS = r"(^|[^eE])\+"
# White space allowed after the closing bracket.
_WHITE_SPACE = " \t\n\r"


def is_empty_text(text: Column) -> Column:
    """Null text, or JSON text whose value is empty or false."""
    return text.isNull() | text.rlike(_EMPTY_JSON)


def parse_track(text: Column) -> Column:
    """Raw ``from_json`` parse; combine with :func:`is_well_formed` before use."""
    return F.from_json(text, TRACK_SCHEMA)


def strip_numbers(text: Column) -> Column:
    """The text without number characters, separators and white space.

    What is left of a numeric array is its brackets and the words ``NaN``,
    ``Infinity`` and ``null``: a short string, cheap for every later test.
    """
    return F.translate(text, _NUMBER_CHARS, "")


def is_well_formed(text: Column, parsed: Column, stripped: Column | None = None) -> Column:
    """True when the text is one array of equally wide (>= 2) numeric fixes.

    ``parsed`` must be ``parse_track(text)`` and ``stripped``, when given,
    ``strip_numbers(text)``; pass both as columns computed once per row, so
    the long text is scanned once here. The bracket count rules out any
    trailing value after the first array: a well-formed track of ``n``
    fixes has exactly ``n + 1`` opening and ``n + 1`` closing brackets.
    """
    n = F.size(parsed)
    rest = strip_numbers(text) if stripped is None else stripped
    opens = F.length(rest) - F.length(F.translate(rest, "[", ""))
    closes = F.length(rest) - F.length(F.translate(rest, "]", ""))
    words = F.translate(rest, "[]", "")
    width = F.size(F.get(parsed, 0))
    same_width = F.forall(
        parsed, lambda f: F.coalesce(f.isNotNull() & (F.size(f) == width), F.lit(False))
    )
    loose_plus = F.when(text.contains("+"), text.rlike(_LOOSE_PLUS)).otherwise(F.lit(False))
    return F.coalesce(
        parsed.isNotNull()
        & (n >= 1)
        & (opens == n + 1)
        & (closes == n + 1)
        & words.rlike(_ONLY_WORDS)
        & ~loose_plus
        & F.rtrim(text, F.lit(_WHITE_SPACE)).endswith("]")
        & (width >= 2)
        & same_width,
        F.lit(False),
    )


def well_formed_fix_count(text: Column) -> Column:
    """Number of fixes of text already known to be well formed, without parsing it.

    A well-formed track of ``n`` fixes has exactly ``n + 1`` opening
    brackets (see :func:`is_well_formed`), so one ``translate`` pass counts
    its fixes.
    """
    return (F.length(text) - F.length(F.translate(text, "[", "")) - F.lit(1)).cast("int")


def verdict_reason(
    text: Column,
    parsed: Column,
    min_points: int = MIN_POINTS,
    max_points: int = MAX_POINTS,
    box: Box = DEFAULT_BOX,
    stripped: Column | None = None,
) -> Column:
    """The first failed rule, or ``valid``: empty, malformed, too_short, too_long, out_of_bounds."""
    n = F.size(parsed)
    return (
        F.when(is_empty_text(text), F.lit(EMPTY))
        .when(~is_well_formed(text, parsed, stripped), F.lit(MALFORMED))
        .when(n < min_points, F.lit(TOO_SHORT))
        .when(n > max_points, F.lit(TOO_LONG))
        .when(~F.forall(parsed, lambda f: fix_in_box(f, box)), F.lit(OUT_OF_BOUNDS))
        .otherwise(F.lit(VALID))
    )


def verdict_point_count(reason: Column, parsed: Column) -> Column:
    """0 for empty tracks, null for malformed ones, otherwise the number of fixes."""
    return (
        F.when(reason == EMPTY, F.lit(0))
        .when(reason == MALFORMED, F.lit(None).cast("int"))
        .otherwise(F.size(parsed))
    )


def usable_track(text: Column, parsed: Column, stripped: Column | None = None) -> Column:
    """Lenient track: the parsed fixes, or an empty array for empty or malformed text."""
    good = ~is_empty_text(text) & is_well_formed(text, parsed, stripped)
    return F.when(good, parsed).otherwise(F.array().cast(TRACK_SCHEMA))
