"""Parsing rules for report text: missing tokens, numbers, months, ids and labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from teamlens.functions import (
    clamp,
    is_missing,
    normalize_label,
    parse_month,
    parse_number,
    parse_team_id,
)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_are_exact(spark):
    values = [None, "", "NA", "N/A", "n/a", "null", "NaN", " NA ", "na", "0"]
    assert _one(spark, is_missing, values) == [True] * 7 + [False] * 3


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12", 12.0), ("-3", -3.0), ("+4.5", 4.5), (" 7 ", 7.0), ("\t8 ", 8.0),
        ("1e2", 100.0), ("2.5E-1", 0.25), ("1,5", None), ("12 people", None), ("--", None),
        ("#REF!", None), ("abc", None), ("?", None), ("NaN", None), ("inf", None),
        ("Infinity", None), (".5", None), ("5.", None), ("1d", None), ("", None), (None, None),
    ],
)
def test_parse_number(spark, text, expected):
    assert _one(spark, parse_number, [text]) == [expected]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-03-01", dt.date(2024, 3, 1)),
        ("2024-03-15", dt.date(2024, 3, 15)),
        ("2024-12-01 00:00:00", dt.date(2024, 12, 1)),
        ("2024-12-01T10:30", dt.date(2024, 12, 1)),
        ("31/02/2023", None), ("2024-13-01", None), ("2023-02-31", None),
        ("TBD", None), ("not-a-date", None), ("n/a", None), (None, None),
        ("2024-03-01xyz", None),
    ],
)
def test_parse_month_keeps_the_day(spark, text, expected):
    assert _one(spark, parse_month, [text]) == [expected]


def test_team_id_accepts_zero_fraction_only(spark):
    values = ["123", "4242.0", "3.7", "x", "T-", "", None, " 12 ", "1e3"]
    assert _one(spark, parse_team_id, values) == [123, 4242, None, None, None, None, None, 12, 1000]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("saint-aubel", "Saint-Aubel"), ("IT", "It"), ("R&D", "R&D"), ("l'estuaire", "L'Estuaire"),
        (" paris ", "Paris"), ("\tnorvik", "Norvik"), ("norvik ", "Norvik"),
        ("ÖSTERGÅRD", "Östergård"), ("customer care", "Customer Care"), ("c++", "C++"),
        ("   ", ""), ("", "Inconnu"), ("NA", "Inconnu"), (None, "Inconnu"),
        ("data & ai", "Data & Ai"), ("x2y", "X2Y"),
    ],
)
def test_label_rule(spark, text, expected):
    assert _one(spark, normalize_label, [text]) == [expected]


def test_label_rule_for_skills_uses_nan(spark):
    out = _one(spark, lambda c: normalize_label(c, missing="Nan"), [None, " SQL ", "sql"])
    assert out == ["Nan", "Sql", "Sql"]


def test_clamp_keeps_null(spark):
    out = _one(spark, lambda c: clamp(c, 0.0, 1.0), [None, -0.5, 0.3, 1.7], "double")
    assert out == [None, 0.0, 0.3, 1.0]
