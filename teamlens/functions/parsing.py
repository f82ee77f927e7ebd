"""Column expressions that turn exported report text into typed values.

Every function here returns a Spark ``Column`` built from built-in SQL
functions, so parsing runs inside the JVM (and, except for the label rule's
higher-order ``transform``, inside whole-stage code generation) on every
executor. Nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the report exports use for "no value". Compared exactly: case and
# surrounding spaces matter, so " NA " is not missing (it is unparseable).
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "null", "NaN")

# Label used for a missing site or job family.
UNKNOWN_LABEL = "Inconnu"
# Label used for a missing skill name.
MISSING_SKILL_LABEL = "Nan"

# Unicode White_Space characters, written out so the class is identical in
# Java regular expressions and in RE2 (DuckDB), where ``\s`` is ASCII only.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
# The same characters as a plain set, for ``trim``, which is much cheaper than a regex.
WHITESPACE_CHARS = "".join(
    chr(c)
    for c in (
        *range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
        0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    )
)

# Optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# An ISO calendar date at the start, optionally followed by a time of day.
MONTH_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)

# Letter runs and non-letter runs; a letter run is capitalised as a word.
_WORD_PIECES = r"(\p{L}+|\P{L}+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True for null or an exact missing-value token."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def strip_whitespace(c: Column | str) -> Column:
    """Remove Unicode whitespace (tabs, no-break spaces, ...) at both ends."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def parse_number(c: Column | str) -> Column:
    """Parse report text as a double; missing or malformed text gives null.

    ``'1,5'``, ``'12 people'``, ``'inf'`` and ``'#REF!'`` are null, as are the
    missing tokens. Surrounding whitespace is ignored.
    """
    # The pattern rejects every missing token, so no separate missing test is needed.
    trimmed = strip_whitespace(c)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def is_unparseable_number(c: Column | str) -> Column:
    """True when a present (non-missing) value does not parse as a number."""
    return ~is_missing(c) & parse_number(c).isNull()


def parse_month(c: Column | str) -> Column:
    """Parse the leading ISO date of a report month, keeping its day.

    ``'2024-03-01'`` and ``'2024-03-01 00:00:00'`` give 2024-03-01; a
    mid-month ``'2024-03-15'`` stays 2024-03-15 (no truncation); ``'TBD'``,
    ``'31/02/2023'`` and ``'2024-13-01'`` give null.
    """
    c = _col(c)
    day = F.regexp_extract(c, MONTH_PATTERN, 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def parse_team_id(c: Column | str) -> Column:
    """Parse an integer id; ``'123.0'`` gives 123, ``'3.7'`` and junk give null."""
    n = parse_number(c)
    whole = F.regexp_extract(strip_whitespace(c), r"^([+-]?[0-9]+)(\.0*)?$", 1)
    return F.when(whole != "", whole.try_cast("bigint")).when((n % 1) == 0, n.try_cast("bigint"))


def normalize_label(c: Column | str, missing: str = UNKNOWN_LABEL) -> Column:
    """Canonical form of a free-text label.

    Missing values become ``missing``. Otherwise the text is stripped of
    Unicode whitespace, lowercased, and every letter that starts the text or
    follows a non-letter is uppercased: ``' saint-aubel'`` gives
    ``'Saint-Aubel'``, ``'R&D'`` stays ``'R&D'``, ``'IT'`` gives ``'It'`` and a
    blank-only label gives ``''``.
    """
    c = _col(c)
    lowered = F.lower(strip_whitespace(c))
    pieces = F.regexp_extract_all(lowered, F.lit(_WORD_PIECES), 1)
    titled = F.array_join(
        F.transform(
            pieces,
            lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)),
        ),
        "",
    )
    return F.when(is_missing(c), F.lit(missing)).otherwise(titled)


def clamp(c: Column | str, lower: float | None = None, upper: float | None = None) -> Column:
    """Bound a value to ``[lower, upper]``; either bound may be omitted.

    Unlike ``greatest``/``least``, a null stays null.
    """
    c = _col(c)
    out = c
    if upper is not None:
        out = F.when(c > F.lit(float(upper)), F.lit(float(upper))).otherwise(out)
    if lower is not None:
        out = F.when(c < F.lit(float(lower)), F.lit(float(lower))).otherwise(out)
    return out


def clamp01(c: Column | str) -> Column:
    """Bound to 0-1, keeping null."""
    return clamp(c, 0.0, 1.0)


def out_of_range(c: Column | str, lower: float, upper: float) -> Column:
    """True when a parsed value is null or outside ``[lower, upper]``."""
    return ~F.coalesce(_col(c).between(lower, upper), F.lit(False))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when the denominator is 0 or null."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0.0)))
