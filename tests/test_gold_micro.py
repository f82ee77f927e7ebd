"""The gold table and latest-month figures on the hand-computed micro fixture."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from teamlens.operators import kpis
from teamlens.operators.gold import GoldBuild, risk_components
from teamlens.operators.periods import latest_period_rows, previous_period_rows

JAN = dt.date(2025, 1, 1)
MAR = dt.date(2025, 3, 1)


@pytest.fixture(scope="module")
def gold(micro):
    return GoldBuild(micro).gold


def _rows(gold):
    return {(r.month, r.site, r.team_id, r.job_family): r.asDict() for r in gold.collect()}


def test_gold_rows_match_hand_computation(gold):
    rows = _rows(gold)
    assert set(rows) == {
        (JAN, "Paris", 1, "It"), (MAR, "Inconnu", 3, "R&D"),
        (MAR, "Paris", 1, "It"), (MAR, "Saint-Denis", 2, "Hr"),
    }
    jan = rows[(JAN, "Paris", 1, "It")]
    assert jan["headcount_actual"] == 40 and jan["headcount_planned"] == 50
    assert jan["headcount_gap"] == -10 and jan["voluntary_leavers"] == 32
    assert jan["attrition_rate"] == pytest.approx(0.8)
    assert jan["open_positions"] == 5
    assert jan["recruitment_tension"] == pytest.approx(0.316667, abs=1e-6)
    assert (jan["skills_available"], jan["skills_required"]) == (15, 20)
    assert jan["skill_coverage"] == pytest.approx(0.75)
    assert jan["collective_risk"] == pytest.approx(0.405833, abs=1e-6)
    assert jan["engagement_score_avg"] == 90 and jan["training_hours_avg"] == 2.5
    assert jan["time_to_fill_days"] == 219 and jan["offer_acceptance_rate"] == 0.75
    assert jan["critical_role_flag"] == 1 and jan["skills_under_covered"] == 1
    assert jan["critical_skill_names"] == "Cloud, Sql"

    unknown = rows[(MAR, "Inconnu", 3, "R&D")]
    assert unknown["collective_risk"] is None
    assert unknown["engagement_score_avg"] is None and unknown["training_hours_avg"] is None
    assert unknown["attrition_rate"] == pytest.approx(0.05)
    assert unknown["skill_coverage"] == 0
    assert unknown["time_to_fill_days"] == 146 and unknown["offer_acceptance_rate"] == 0.5
    assert unknown["critical_skill_names"] == "Non renseigne"

    paris = rows[(MAR, "Paris", 1, "It")]
    assert paris["skill_coverage"] == 1 and paris["critical_skill_names"] == "Nan"
    assert paris["collective_risk"] == pytest.approx(0.12)

    hr = rows[(MAR, "Saint-Denis", 2, "Hr")]
    assert hr["headcount_actual"] == 0 and hr["voluntary_leavers"] == 0
    assert hr["recruitment_tension"] == pytest.approx(0.65)
    assert hr["skill_coverage"] == pytest.approx(0.4)
    assert hr["collective_risk"] == pytest.approx(0.495)


def test_risk_terms_add_up(gold):
    for r in risk_components(gold).collect():
        terms = [r.attrition_term, r.gap_term, r.tension_term, r.skill_term,
                 r.absenteeism_term, r.engagement_term]
        if any(t is None for t in terms):
            assert r.collective_risk is None
        else:
            assert r.collective_risk == pytest.approx(min(max(sum(terms), 0.0), 1.0))


def test_latest_and_previous_periods(gold):
    assert {r.month for r in latest_period_rows(gold).collect()} == {MAR}
    assert {r.month for r in previous_period_rows(gold).collect()} == {JAN}
    assert latest_period_rows(gold, "Lyon", "global").count() == 0
    assert latest_period_rows(gold, "Paris", "global").count() == 1


def test_executive_snapshot(gold):
    r = kpis.executive_snapshot(gold).first()
    assert r.month_reference == MAR
    assert (r.headcount_actual, r.headcount_planned, r.headcount_gap) == (60, 50, 10)
    assert (r.voluntary_leavers, r.open_positions) == (5, 20)
    assert r.recruitment_tension == pytest.approx(0.416667, abs=1e-6)
    assert r.skill_coverage == pytest.approx(0.466667, abs=1e-6)
    assert r.attrition_weighted == pytest.approx(5 / 61)
    assert r.collective_risk == pytest.approx(0.3075)


def test_three_attrition_summaries_differ(gold):
    headline = kpis.headline_kpis(gold).first()
    assert headline.attrition == pytest.approx(5 / 60)
    mean = kpis.attrition_measures_by_month(gold).filter(F.col("month") == MAR).first()
    assert mean.attrition_mean == pytest.approx(0.05)
    assert mean.attrition_weighted == pytest.approx(5 / 61)
    assert mean.attrition_ratio == pytest.approx(5 / 60)


def test_null_modes_for_means(gold):
    zero = kpis.scope_kpis(gold, nulls="zero").first()
    skip = kpis.scope_kpis(gold, nulls="skip").first()
    assert zero.collective_risk == pytest.approx(0.205)
    assert skip.collective_risk == pytest.approx(0.3075)
    assert (zero.teams, zero.sites) == (3, 3)


def test_period_deltas(gold):
    deltas = {r.kpi: r for r in kpis.kpi_period_deltas(gold).collect()}
    assert set(deltas) == {"headcount_actual", "headcount_planned", "headcount_gap", "attrition",
                           "voluntary_leavers", "recruitment_tension"}
    a = deltas["headcount_actual"]
    assert (a.current, a.previous, a.delta, a.status) == (60, 40, 20, "positive")
    leavers = deltas["voluntary_leavers"]
    assert (leavers.current, leavers.previous, leavers.status) == (5, 32, "positive")
    gap = deltas["headcount_gap"]
    assert gap.previous == -10 and gap.status == "positive"
