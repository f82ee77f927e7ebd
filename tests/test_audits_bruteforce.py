"""Audits and approximate figures checked against brute-force pandas versions on small tables."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest

from teamlens import jobs

MISSING = {"", "NA", "N/A", "n/a", "null", "NaN"}
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
WS = "".join(chr(c) for c in (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                              0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
TABLES = ("headcount_reports", "skill_reports", "recruitment_reports", "job_roles")


def missing(v) -> bool:
    return v is None or (isinstance(v, float) and np.isnan(v)) or (isinstance(v, str) and v in MISSING)


def number(v):
    if not isinstance(v, str):
        return None
    t = v.strip(WS)
    return float(t) if NUMBER.fullmatch(t) else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def raw(folder):
    return {t: pd.read_parquet(f"{folder}/{t}.parquet") for t in TABLES}


def _anomalies(table: str, df: pd.DataFrame) -> int:
    def lt0(c):
        return sum(1 for v in df[c] if (x := number(v)) is not None and x < 0)

    def outside(c, lo, hi):
        return sum(1 for v in df[c] if (x := number(v)) is None or not lo <= x <= hi)

    if table == "headcount_reports":
        return (lt0("headcount_actual") + lt0("headcount_planned") + lt0("voluntary_leavers")
                + outside("engagement_score_avg", 0, 100) + outside("absenteeism_rate", 0, 1)
                + outside("critical_skill_coverage_rate", 0, 1))
    if table == "skill_reports":
        return lt0("required_people_count") + lt0("available_people_count")
    if table == "recruitment_reports":
        return lt0("open_positions") + lt0("time_to_fill_days") + outside("offer_acceptance_rate", 0, 1)
    return 0


def test_quality_report_matches_brute_force(spark, folder, raw):
    got = {r.source_table: r for r in jobs.data_quality_report(spark, folder).collect()}
    for table, df in raw.items():
        cells = [[None if missing(v) else str(v) for v in row]
                 for row in df.astype(object).itertuples(index=False)]
        n_missing = sum(missing(v) for row in df.astype(object).itertuples(index=False) for v in row)
        distinct = len({tuple(row) for row in cells})
        r = got[table]
        assert (r.row_count, r.column_count) == (len(df), df.shape[1])
        assert r.missing_values == n_missing
        assert r.duplicate_rows == len(df) - distinct
        assert r.anomalies == _anomalies(table, df)


def test_duplicate_summary_matches_brute_force(spark, folder, raw):
    got = {r.source_table: r for r in jobs.duplicate_rows_summary(spark, folder).collect()}
    for table, df in raw.items():
        rows = [tuple(None if (isinstance(v, float) and np.isnan(v)) else v for v in row)
                for row in df.astype(object).itertuples(index=False)]
        counts = pd.Series(rows).value_counts()
        r = got[table]
        assert r.distinct_rows == len(counts)
        assert r.repeated_groups == int((counts >= 2).sum())
        assert r.extra_copies == len(rows) - len(counts)
        assert r.max_copies == int(counts.max())
        if "received_at" in df.columns:
            others = [i for i, c in enumerate(df.columns) if c != "received_at"]
            arrival = df.columns.get_loc("received_at")
            groups: dict = {}
            for row in set(rows):
                groups.setdefault(tuple(row[i] for i in others), set()).add(row[arrival])
            assert r.resent_groups == sum(1 for v in groups.values() if len(v) >= 2)
        else:
            assert r.resent_groups == 0


def test_column_profile_matches_brute_force(spark, folder, raw):
    got = {(r.source_table, r.column_name): r for r in jobs.column_profile(spark, folder).collect()}
    numeric = {"headcount_actual", "headcount_planned", "voluntary_leavers", "engagement_score_avg",
               "training_hours_avg", "absenteeism_rate", "critical_skill_coverage_rate",
               "required_people_count", "available_people_count", "open_positions",
               "time_to_fill_days", "offer_acceptance_rate", "critical_role_flag"}
    for table, df in raw.items():
        for c in df.columns:
            values = list(df[c].astype(object))
            r = got[(table, c)]
            present = [v for v in values if not missing(v)]
            assert r.row_count == len(values)
            assert r.missing_count == len(values) - len(present)
            assert r.distinct_count == len({str(v) for v in present})
            if c in numeric:
                assert r.unparseable_count == sum(1 for v in present if number(v) is None)
            elif c not in ("month", "team_id"):
                assert r.unparseable_count == 0


def test_approx_scope_counts_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    gold = jobs.gold_table(spark, folder).toPandas()
    exact = gold.groupby("month").agg(teams=("team_id", "nunique"), sites=("site", "nunique"))
    approx = jobs.approx_scope_counts(spark, folder).toPandas().set_index("month")
    assert set(approx.index) == set(exact.index)
    for month, row in exact.iterrows():
        est = approx.loc[month]
        assert abs(est.approx_teams - row.teams) <= 0.05 * row.teams
        assert abs(est.approx_sites - row.sites) <= 0.05 * row.sites
        assert est.approx_teams >= 1 and est.approx_sites >= 1


def test_approx_medians_rank_within_one_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    w = jobs.team_month_headcount(spark, folder).toPandas()
    r = jobs.recruitment_summary(spark, folder).toPandas()
    joined = w.merge(r, on=["month", "site", "job_family"], how="inner")
    got = jobs.approx_imputation_medians(spark, folder).first()
    for column, estimate in (("time_to_fill_days", got.median_time_to_fill_days),
                             ("offer_acceptance_rate", got.median_offer_acceptance_rate)):
        values = np.sort(joined[column].dropna().to_numpy())
        n = len(values)
        lo, hi = np.quantile(values, 0.49), np.quantile(values, 0.51)
        assert lo - 1e-12 <= estimate <= hi + 1e-12, (column, estimate, lo, hi, n)


def test_exact_medians_match_numpy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    w = jobs.team_month_headcount(spark, folder).toPandas()
    r = jobs.recruitment_summary(spark, folder).toPandas()
    joined = w.merge(r, on=["month", "site", "job_family"], how="inner")
    got = jobs.imputation_medians(spark, folder).first()
    assert got.median_time_to_fill_days == pytest.approx(np.median(joined.time_to_fill_days.dropna()))
    assert got.median_offer_acceptance_rate == pytest.approx(np.median(joined.offer_acceptance_rate.dropna()))
