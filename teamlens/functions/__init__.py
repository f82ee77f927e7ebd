"""Scalar column expressions: parsing, label normalisation and bounds."""

from teamlens.functions.parsing import (
    MISSING_SKILL_LABEL,
    MISSING_TOKENS,
    UNKNOWN_LABEL,
    clamp,
    clamp01,
    is_missing,
    is_unparseable_number,
    normalize_label,
    out_of_range,
    parse_month,
    parse_number,
    parse_team_id,
    safe_ratio,
    strip_whitespace,
)

__all__ = [
    "MISSING_SKILL_LABEL",
    "MISSING_TOKENS",
    "UNKNOWN_LABEL",
    "clamp",
    "clamp01",
    "is_missing",
    "is_unparseable_number",
    "normalize_label",
    "out_of_range",
    "parse_month",
    "parse_number",
    "parse_team_id",
    "safe_ratio",
    "strip_whitespace",
]
