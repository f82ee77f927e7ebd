"""Period comparisons, null handling and ranking ties on small hand-built gold rows."""

import datetime as dt

import pytest

from teamlens.operators import kpis
from teamlens.operators.gold import GOLD_COLUMNS
from teamlens.operators.periods import latest_period_rows, previous_period_rows

SCHEMA = (
    "month date, site string, team_id bigint, job_family string, headcount_actual double, "
    "headcount_planned double, headcount_gap double, attrition_rate double, voluntary_leavers double, "
    "open_positions double, recruitment_tension double, skills_available double, skills_required double, "
    "skill_coverage double, collective_risk double, engagement_score_avg double, training_hours_avg double, "
    "absenteeism_rate double, time_to_fill_days double, offer_acceptance_rate double, critical_role_flag int, "
    "skills_under_covered bigint, critical_skill_names string"
)


def gold_rows(spark, rows):
    full = []
    for r in rows:
        base = dict.fromkeys(GOLD_COLUMNS, None)
        base.update(
            headcount_actual=10.0, headcount_planned=10.0, headcount_gap=0.0, attrition_rate=0.1,
            voluntary_leavers=1.0, open_positions=0.0, recruitment_tension=0.5, skills_available=0.0,
            skills_required=0.0, skill_coverage=1.0, collective_risk=0.2, critical_role_flag=0,
            skills_under_covered=0, critical_skill_names="Nan",
        )
        base.update(r)
        full.append(tuple(base[c] for c in GOLD_COLUMNS))
    return spark.createDataFrame(full, SCHEMA)


M1, M2, M4 = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 4, 1)


def test_previous_period_skips_calendar_gaps(spark):
    g = gold_rows(spark, [
        dict(month=M1, site="A", team_id=1, job_family="X"),
        dict(month=M4, site="A", team_id=1, job_family="X"),
    ])
    assert [r.month for r in previous_period_rows(g).collect()] == [M1]


def test_single_month_has_no_previous_and_neutral_deltas(spark):
    g = gold_rows(spark, [dict(month=M1, site="A", team_id=1, job_family="X")])
    assert previous_period_rows(g).count() == 0
    deltas = kpis.kpi_period_deltas(g).collect()
    assert len(deltas) == 6
    assert all(r.status == "neutral" and r.delta is None and r.previous == 0 for r in deltas)


def test_unchanged_attrition_is_negative(spark):
    g = gold_rows(spark, [
        dict(month=M1, site="A", team_id=1, job_family="X"),
        dict(month=M2, site="A", team_id=1, job_family="X"),
    ])
    d = {r.kpi: r for r in kpis.kpi_period_deltas(g).collect()}
    assert d["attrition"].delta == 0 and d["attrition"].status == "negative"
    assert d["headcount_actual"].status == "positive"


def test_site_deltas_use_each_sites_own_months(spark):
    g = gold_rows(spark, [
        dict(month=M1, site="A", team_id=1, job_family="X", headcount_actual=5.0),
        dict(month=M2, site="A", team_id=1, job_family="X", headcount_actual=8.0),
        dict(month=M1, site="B", team_id=2, job_family="X", headcount_actual=3.0),
        dict(month=M4, site="B", team_id=2, job_family="X", headcount_actual=2.0),
    ])
    got = {(r.site, r.kpi): r for r in kpis.site_kpi_deltas(g).collect()}
    assert got[("A", "headcount_actual")].month == M2
    assert got[("A", "headcount_actual")].delta == 3
    assert got[("B", "headcount_actual")].month == M4
    assert got[("B", "headcount_actual")].status == "negative"
    for site in ("A", "B"):
        single = {r.kpi: r for r in kpis.kpi_period_deltas(g, site).collect()}
        for kpi, r in single.items():
            other = got[(site, kpi)]
            assert (r.current, r.previous, r.delta, r.status) == (
                other.current, other.previous, other.delta, other.status)


def test_headline_null_modes_and_empty_view(spark):
    g = gold_rows(spark, [
        dict(month=M1, site="A", team_id=1, job_family="X", recruitment_tension=None),
        dict(month=M1, site="A", team_id=2, job_family="X", recruitment_tension=0.6),
    ])
    assert kpis.headline_kpis(g, nulls="zero").first().recruitment_tension == pytest.approx(0.3)
    assert kpis.headline_kpis(g, nulls="skip").first().recruitment_tension == pytest.approx(0.6)
    assert kpis.headline_kpis(g, site="Nowhere").count() == 0
    assert kpis.scope_kpis(g, site="Nowhere").count() == 0


def test_top_k_ties_break_on_team_id(spark):
    g = gold_rows(spark, [
        dict(month=M1, site="A", team_id=t, job_family="X", attrition_rate=0.5, collective_risk=None if t == 1 else 0.3)
        for t in (7, 3, 9, 1, 5, 2)
    ])
    assert [r.team_id for r in kpis.top_teams_by_attrition(g, k=5).collect()] == [1, 2, 3, 5, 7]
    assert [r.team_id for r in kpis.top_teams_by_risk(g, k=3).collect()] == [2, 3, 5]
    assert kpis.top_teams_by_risk(g, k=12).collect()[-1].team_id == 1


def test_rank_within_site_puts_nulls_last_and_tied(spark):
    g = gold_rows(spark, [
        dict(month=M1, site="A", team_id=1, job_family="X", collective_risk=0.5),
        dict(month=M1, site="A", team_id=2, job_family="X", collective_risk=0.5),
        dict(month=M1, site="A", team_id=3, job_family="X", collective_risk=0.1),
        dict(month=M1, site="A", team_id=4, job_family="X", collective_risk=None),
        dict(month=M1, site="A", team_id=5, job_family="X", collective_risk=None),
    ])
    ranks = {r.team_id: (r.risk_rank, r.teams_in_site) for r in kpis.team_risk_rank_within_site(g).collect()}
    assert ranks == {1: (1, 5), 2: (1, 5), 3: (3, 5), 4: (4, 5), 5: (4, 5)}


def test_skill_share_is_null_when_total_is_zero(spark):
    g = gold_rows(spark, [dict(month=M1, site="A", team_id=1, job_family="X", skills_available=0.0)])
    assert kpis.skill_share_by_job_family(g).first().share is None
    g2 = gold_rows(spark, [
        dict(month=M1, site="A", team_id=1, job_family="X", skills_available=3.0),
        dict(month=M1, site="A", team_id=2, job_family="Y", skills_available=1.0),
    ])
    shares = {r.job_family: r.share for r in kpis.skill_share_by_job_family(g2).collect()}
    assert shares == {"X": 0.75, "Y": 0.25}


def test_last_periods_trend_keeps_present_months(spark):
    months = [dt.date(2024, m, 1) for m in (1, 2, 3, 5, 8, 9)]
    g = gold_rows(spark, [dict(month=m, site="A", team_id=1, job_family="X") for m in months])
    assert [r.month for r in kpis.last_periods_trend(g, n=4).collect()] == months[-4:]
    assert kpis.last_periods_trend(g, n=12).count() == 6


def test_latest_view_anchor(spark):
    g = gold_rows(spark, [
        dict(month=M1, site="A", team_id=1, job_family="X"),
        dict(month=M2, site="B", team_id=2, job_family="X"),
    ])
    assert [r.month for r in latest_period_rows(g, "A", "view").collect()] == [M1]
    assert latest_period_rows(g, "A", "global").count() == 0
    with pytest.raises(ValueError):
        latest_period_rows(g, "A", "other")


def test_dimension_values_and_preview(spark):
    g = gold_rows(spark, [
        dict(month=M1, site=s, team_id=i, job_family="X") for i, s in enumerate(["b", "", "a", "b", "Inconnu"])
    ])
    assert [r.site for r in kpis.dimension_values(g).collect()] == ["", "Inconnu", "a", "b"]
    p = kpis.preview(g, rows=2, columns=3, order=["team_id"])
    assert p.columns == ["month", "site", "team_id"] and [r.team_id for r in p.collect()] == [0, 1]


def test_conform_columns_fills_absent_and_bad_measures(spark):
    from teamlens.sources.published import conform_columns

    df = spark.createDataFrame([("A", "3"), ("B", "abc"), ("C", None)], "site string, headcount_gap string")
    out = conform_columns(df, ["site", "headcount_gap", "collective_risk", "job_family"],
                          {"headcount_gap": 0.0, "collective_risk": 0.0})
    rows = [tuple(r) for r in out.orderBy("site").collect()]
    assert rows == [("A", 3.0, 0.0, None), ("B", 0.0, 0.0, None), ("C", 0.0, 0.0, None)]


def test_distributed_rank_matches_window_rank_with_a_hot_group(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        # Most rows sit in one group, with ties and nulls spread across it.
        group = "hot" if i % 10 else f"g{i % 7}"
        value = None if i % 97 == 0 else float(rnd.randint(0, 400)) / 4
        rows.append((group, i, value))
    df = spark.createDataFrame(rows, "grp string, id int, v double")
    got = kpis.rank_within_groups(df, "grp", "v", "r", partitions=16)
    expected = df.select(
        "grp", "id", "v",
        F.rank().over(Window.partitionBy("grp").orderBy(F.col("v").desc_nulls_last())).cast("int").alias("r"),
        F.count(F.lit(1)).over(Window.partitionBy("grp")).alias("grp_size"),
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
