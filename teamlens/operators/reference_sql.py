"""Reference SQL (DuckDB dialect) stating what the queries return.

These statements restate each query's definition in plain SQL over the raw
tables, registered as views under their own names (``headcount_reports``,
``skill_reports``, ``recruitment_reports``, ``job_roles``). They are an
independent check of the Spark jobs: tests run both and compare the rows.
They are not used to compute anything in production.

The shared prefix ``GOLD_VIEWS`` builds the cleaned tables, the three
consolidations, the medians and gold as common table expressions; each query
appends its final ``SELECT``.
"""

from __future__ import annotations

from teamlens.operators.staffing_sql import STAFFING_QUERIES

MISSING = "('', 'NA', 'N/A', 'n/a', 'null', 'NaN')"
WS = (
    r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
MONTH = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN {MISSING})"


def _num(c: str) -> str:
    s = _strip(c)
    return f"(CASE WHEN regexp_full_match({s}, '{NUMBER}') THEN CAST({s} AS DOUBLE) END)"


def _month(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '{MONTH}') THEN TRY_CAST(regexp_extract({c}, '{MONTH}', 1) AS DATE) END)"


def _team(c: str) -> str:
    n = _num(c)
    return f"(CASE WHEN {n} = floor({n}) THEN TRY_CAST({n} AS BIGINT) END)"


def _label(c: str, missing: str = "Inconnu") -> str:
    pieces = f"regexp_extract_all(lower({_strip(c)}), '\\p{{L}}+|\\P{{L}}+')"
    titled = f"array_to_string(list_transform({pieces}, lambda w: upper(w[1]) || w[2:]), '')"
    return f"(CASE WHEN {_missing(c)} THEN '{missing}' ELSE coalesce({titled}, '') END)"


def _clamp(x: str, lo: float | None = None, hi: float | None = None) -> str:
    out = x
    if hi is not None:
        out = f"(CASE WHEN {x} > {hi} THEN {hi} ELSE {out} END)"
    if lo is not None:
        out = f"(CASE WHEN {x} < {lo} THEN {lo} ELSE {out} END)"
    return out


def _c01(x: str) -> str:
    return _clamp(x, 0.0, 1.0)


GOLD_VIEWS = f"""
WITH
hc_parsed AS (
  SELECT {_month('month')} AS month, {_label('site')} AS site, {_label('job_family')} AS job_family,
         {_team('team_id')} AS team_id,
         {_num('headcount_actual')} AS a, {_num('headcount_planned')} AS p,
         {_num('voluntary_leavers')} AS l, {_num('engagement_score_avg')} AS e,
         {_num('training_hours_avg')} AS t, {_num('absenteeism_rate')} AS ab,
         {_num('critical_skill_coverage_rate')} AS cv, timezone('UTC', received_at) AS received_at
  FROM headcount_reports
),
hc_bounded AS (
  SELECT month, site, job_family, team_id,
         {_clamp('a', 0.0)} AS headcount_actual, {_clamp('p', 0.0)} AS headcount_planned,
         {_clamp('l', 0.0)} AS l0, {_clamp('e', 0.0, 100.0)} AS engagement_score_avg,
         {_clamp('t', 0.0)} AS training_hours_avg, {_clamp('ab', 0.0, 1.0)} AS absenteeism_rate,
         {_clamp('cv', 0.0, 1.0)} AS critical_skill_coverage_rate, received_at
  FROM hc_parsed WHERE month IS NOT NULL AND team_id IS NOT NULL
),
clean_headcount AS (
  SELECT month, site, job_family, team_id, headcount_actual, headcount_planned,
         CASE WHEN l0 IS NOT NULL THEN least(l0, coalesce(headcount_actual, 0.0)) END AS voluntary_leavers,
         engagement_score_avg, training_hours_avg, absenteeism_rate, critical_skill_coverage_rate, received_at
  FROM hc_bounded
),
clean_skills AS (
  SELECT month, team_id, skill_name,
         {_clamp('rq', 0.0)} AS required_people_count, {_clamp('av', 0.0)} AS available_people_count, received_at
  FROM (
    SELECT {_month('month')} AS month, {_team('team_id')} AS team_id, {_label('skill_name', 'Nan')} AS skill_name,
           {_num('required_people_count')} AS rq, {_num('available_people_count')} AS av, timezone('UTC', received_at) AS received_at
    FROM skill_reports
  ) WHERE month IS NOT NULL AND team_id IS NOT NULL
),
clean_recruitment AS (
  SELECT month, site, job_family, {_clamp('op', 0.0)} AS open_positions,
         {_clamp('d', 0.0, 365.0)} AS time_to_fill_days, {_clamp('ac', 0.0, 1.0)} AS offer_acceptance_rate, received_at
  FROM (
    SELECT {_month('month')} AS month, {_label('site')} AS site, {_label('job_family')} AS job_family,
           {_num('open_positions')} AS op, {_num('time_to_fill_days')} AS d,
           {_num('offer_acceptance_rate')} AS ac, timezone('UTC', received_at) AS received_at
    FROM recruitment_reports
  ) WHERE month IS NOT NULL
),
clean_roles AS (
  SELECT {_label('job_family')} AS job_family,
         coalesce(TRY_CAST(trunc(coalesce({_num('critical_role_flag')}, 0.0)) AS INTEGER), 0) AS critical_role_flag
  FROM job_roles
),
w AS (
  SELECT month, site, job_family, team_id,
         coalesce(sum(headcount_actual), 0.0) AS headcount_actual,
         coalesce(sum(headcount_planned), 0.0) AS headcount_planned,
         coalesce(sum(voluntary_leavers), 0.0) AS voluntary_leavers,
         avg(engagement_score_avg) AS engagement_score_avg, avg(training_hours_avg) AS training_hours_avg,
         avg(absenteeism_rate) AS absenteeism_rate, avg(critical_skill_coverage_rate) AS workforce_skill_coverage
  FROM clean_headcount GROUP BY ALL
),
s AS (
  SELECT month, team_id, skills_required, skills_available, critical_skill_names, skills_under_covered,
         CASE WHEN skills_required > 0 THEN {_c01('skills_available / skills_required')} ELSE 1.0 END AS skill_coverage
  FROM (
    SELECT month, team_id,
           coalesce(sum(required_people_count), 0.0) AS skills_required,
           coalesce(sum(available_people_count), 0.0) AS skills_available,
           array_to_string(list_sort(list_distinct(list(skill_name))), ', ') AS critical_skill_names,
           count(*) FILTER (WHERE available_people_count < required_people_count) AS skills_under_covered
    FROM clean_skills GROUP BY month, team_id
  )
),
r AS (
  SELECT month, site, job_family, coalesce(sum(open_positions), 0.0) AS open_positions,
         avg(time_to_fill_days) AS time_to_fill_days, avg(offer_acceptance_rate) AS offer_acceptance_rate
  FROM clean_recruitment GROUP BY ALL
),
wr AS (
  SELECT w.*, r.open_positions, r.time_to_fill_days, r.offer_acceptance_rate
  FROM w LEFT JOIN r USING (month, site, job_family)
),
medians AS (
  SELECT quantile_cont(time_to_fill_days, 0.5) AS median_time_to_fill_days,
         quantile_cont(offer_acceptance_rate, 0.5) AS median_offer_acceptance_rate
  FROM wr
),
filled AS (
  SELECT w.month, w.site, w.team_id, w.job_family, w.headcount_actual, w.headcount_planned, w.voluntary_leavers,
         coalesce(r.open_positions, 0.0) AS open_positions,
         coalesce(s.skills_available, 0.0) AS skills_available,
         coalesce(s.skills_required, 0.0) AS skills_required,
         {_c01('coalesce(s.skill_coverage, w.workforce_skill_coverage, 0.0)')} AS skill_coverage,
         w.engagement_score_avg, w.training_hours_avg, w.absenteeism_rate,
         coalesce(r.time_to_fill_days, (SELECT median_time_to_fill_days FROM medians)) AS time_to_fill_days,
         coalesce(r.offer_acceptance_rate, (SELECT median_offer_acceptance_rate FROM medians)) AS offer_acceptance_rate,
         coalesce(ro.critical_role_flag, 0) AS critical_role_flag,
         coalesce(s.skills_under_covered, 0) AS skills_under_covered,
         coalesce(s.critical_skill_names, 'Non renseigne') AS critical_skill_names
  FROM w
  LEFT JOIN s USING (month, team_id)
  LEFT JOIN r ON w.month = r.month AND w.site = r.site AND w.job_family = r.job_family
  LEFT JOIN clean_roles ro ON w.job_family = ro.job_family
),
rated AS (
  SELECT *, headcount_actual - headcount_planned AS headcount_gap,
         CASE WHEN headcount_actual > 0 THEN {_c01('voluntary_leavers / headcount_actual')} ELSE 0.0 END AS attrition_rate,
         ((CASE WHEN headcount_planned <> 0 THEN {_c01('open_positions / headcount_planned')} ELSE 0.0 END)
          + {_c01('time_to_fill_days / 365.0')} + {_c01('1.0 - offer_acceptance_rate')}) / 3.0 AS recruitment_tension,
         CASE WHEN headcount_planned <> 0 THEN {_c01('(headcount_planned - headcount_actual) / headcount_planned')} ELSE 0.0 END AS gap_pressure
  FROM filled
),
gold AS (
  SELECT month, site, team_id, job_family, headcount_actual, headcount_planned, headcount_gap, attrition_rate,
         voluntary_leavers, open_positions, recruitment_tension, skills_available, skills_required, skill_coverage,
         {_c01('0.30 * attrition_rate + 0.25 * gap_pressure + 0.20 * recruitment_tension + 0.15 * ' + _c01('1.0 - skill_coverage') + ' + 0.05 * absenteeism_rate + 0.05 * ' + _c01('1.0 - engagement_score_avg / 100.0'))} AS collective_risk,
         engagement_score_avg, training_hours_avg, absenteeism_rate, time_to_fill_days, offer_acceptance_rate,
         critical_role_flag, skills_under_covered, critical_skill_names
  FROM rated
),
latest AS (
  SELECT * FROM gold WHERE month = (SELECT max(month) FROM gold)
)
"""

_RISK_ORDER = "collective_risk DESC NULLS LAST"

QUERIES: dict[str, str] = {
    "clean_headcount_reports": "SELECT * FROM clean_headcount",
    "clean_skill_reports": "SELECT * FROM clean_skills",
    "clean_recruitment_reports": "SELECT * FROM clean_recruitment",
    "clean_job_roles": "SELECT * FROM clean_roles",
    "team_month_headcount": "SELECT * FROM w",
    "team_skill_summary": (
        "SELECT month, team_id, skills_required, skills_available, critical_skill_names, "
        "skills_under_covered, skill_coverage FROM s"
    ),
    "recruitment_summary": "SELECT * FROM r",
    "imputation_medians": "SELECT * FROM medians",
    "build_gold_table": "SELECT * FROM gold",
    "gold_table": "SELECT * FROM gold",
    "gap_by_site": (
        "SELECT site, coalesce(sum(headcount_gap), 0.0) AS headcount_gap FROM latest "
        "GROUP BY site ORDER BY headcount_gap, site"
    ),
    "tension_by_site": (
        "SELECT site, avg(recruitment_tension) AS recruitment_tension FROM latest "
        "GROUP BY site ORDER BY recruitment_tension ASC NULLS LAST, site"
    ),
    "coverage_by_job_family": (
        "SELECT job_family, avg(skill_coverage) AS skill_coverage FROM latest "
        "GROUP BY job_family ORDER BY skill_coverage ASC NULLS LAST, job_family"
    ),
    "skill_share_by_job_family": (
        "SELECT job_family, skills_available, skills_available / nullif(sum(skills_available) OVER (), 0) AS share "
        "FROM (SELECT job_family, coalesce(sum(skills_available), 0.0) AS skills_available FROM latest GROUP BY job_family)"
    ),
    "critical_role_summary": (
        "SELECT critical_role_flag, coalesce(sum(headcount_actual), 0.0) AS headcount_actual, "
        "coalesce(sum(headcount_planned), 0.0) AS headcount_planned, coalesce(sum(headcount_gap), 0.0) AS headcount_gap, "
        "coalesce(sum(voluntary_leavers), 0.0) AS voluntary_leavers, "
        "sum(voluntary_leavers) / greatest(coalesce(sum(headcount_actual), 0.0), 1.0) AS attrition, "
        "avg(collective_risk) AS collective_risk, count(DISTINCT team_id) AS teams "
        "FROM latest GROUP BY critical_role_flag"
    ),
    "team_profiles": (
        "SELECT site, team_id, job_family, headcount_actual, recruitment_tension, attrition_rate "
        "FROM latest ORDER BY site, job_family, team_id"
    ),
    "site_job_history": (
        "SELECT site, job_family, coalesce(sum(headcount_actual), 0.0) AS headcount_actual, "
        "coalesce(sum(headcount_planned), 0.0) AS headcount_planned, "
        "coalesce(sum(voluntary_leavers), 0.0) AS voluntary_leavers, avg(recruitment_tension) AS recruitment_tension, "
        "avg(skill_coverage) AS skill_coverage, avg(collective_risk) AS collective_risk, "
        "coalesce(sum(headcount_actual), 0.0) - coalesce(sum(headcount_planned), 0.0) AS headcount_gap "
        f"FROM gold GROUP BY site, job_family ORDER BY {_RISK_ORDER}, site, job_family"
    ),
    "site_job_snapshot": (
        "SELECT site, job_family, coalesce(sum(headcount_actual), 0.0) AS headcount_actual, "
        "coalesce(sum(headcount_planned), 0.0) AS headcount_planned, coalesce(sum(headcount_gap), 0.0) AS headcount_gap, "
        "avg(attrition_rate) AS attrition_rate, avg(recruitment_tension) AS recruitment_tension, "
        "avg(skill_coverage) AS skill_coverage, avg(collective_risk) AS collective_risk, "
        "coalesce(sum(voluntary_leavers), 0.0) AS voluntary_leavers, coalesce(sum(open_positions), 0.0) AS open_positions "
        f"FROM latest GROUP BY site, job_family ORDER BY {_RISK_ORDER}, site, job_family"
    ),
    "executive_snapshot": (
        "SELECT max(month) AS month_reference, coalesce(sum(headcount_actual), 0.0) AS headcount_actual, "
        "coalesce(sum(headcount_planned), 0.0) AS headcount_planned, coalesce(sum(headcount_gap), 0.0) AS headcount_gap, "
        "sum(attrition_rate * greatest(headcount_actual, 1.0)) / sum(greatest(headcount_actual, 1.0)) AS attrition_weighted, "
        "coalesce(sum(voluntary_leavers), 0.0) AS voluntary_leavers, coalesce(sum(open_positions), 0.0) AS open_positions, "
        "avg(recruitment_tension) AS recruitment_tension, avg(skill_coverage) AS skill_coverage, "
        "avg(collective_risk) AS collective_risk FROM latest"
    ),
    "headline_kpis": (
        "SELECT max(month) AS month, coalesce(sum(headcount_actual), 0.0) AS headcount_actual, "
        "coalesce(sum(headcount_planned), 0.0) AS headcount_planned, coalesce(sum(headcount_gap), 0.0) AS headcount_gap, "
        "coalesce(sum(voluntary_leavers), 0.0) AS voluntary_leavers, "
        "sum(voluntary_leavers) / greatest(coalesce(sum(headcount_actual), 0.0), 1.0) AS attrition, "
        "avg(coalesce(recruitment_tension, 0.0)) AS recruitment_tension FROM latest HAVING count(*) > 0"
    ),
    "scope_kpis": (
        "SELECT max(month) AS month, count(DISTINCT team_id) AS teams, count(DISTINCT site) AS sites, "
        "avg(coalesce(collective_risk, 0.0)) AS collective_risk, avg(coalesce(skill_coverage, 0.0)) AS skill_coverage, "
        "avg(coalesce(absenteeism_rate, 0.0)) AS absenteeism_rate FROM latest HAVING count(*) > 0"
    ),
    "monthly_trend": (
        "SELECT month, coalesce(sum(headcount_actual), 0.0) AS headcount_actual, "
        "coalesce(sum(headcount_planned), 0.0) AS headcount_planned, coalesce(sum(voluntary_leavers), 0.0) AS voluntary_leavers, "
        "coalesce(sum(open_positions), 0.0) AS open_positions, "
        "coalesce(sum(headcount_actual), 0.0) - coalesce(sum(headcount_planned), 0.0) AS headcount_gap "
        "FROM gold GROUP BY month ORDER BY month"
    ),
    "job_family_monthly_trend": (
        "SELECT month, job_family, coalesce(sum(headcount_actual), 0.0) AS headcount_actual, "
        "coalesce(sum(headcount_planned), 0.0) AS headcount_planned, coalesce(sum(voluntary_leavers), 0.0) AS voluntary_leavers, "
        "sum(headcount_actual) - sum(headcount_planned) AS headcount_gap, "
        "sum(voluntary_leavers) / greatest(coalesce(sum(headcount_actual), 0.0), 1.0) AS attrition, "
        "count(DISTINCT team_id) AS teams FROM gold GROUP BY month, job_family"
    ),
    "site_month_risk": (
        "SELECT site, month, avg(collective_risk) AS collective_risk, avg(recruitment_tension) AS recruitment_tension, "
        "coalesce(sum(headcount_gap), 0.0) AS headcount_gap, count(*) AS rows FROM gold GROUP BY site, month"
    ),
    "attrition_measures_by_month": (
        "SELECT month, sum(attrition_rate * greatest(headcount_actual, 1.0)) / sum(greatest(headcount_actual, 1.0)) AS attrition_weighted, "
        "avg(attrition_rate) AS attrition_mean, "
        "sum(voluntary_leavers) / greatest(coalesce(sum(headcount_actual), 0.0), 1.0) AS attrition_ratio "
        "FROM gold GROUP BY month"
    ),
    "top_teams_by_attrition": (
        "SELECT team_id, avg(attrition_rate) AS attrition_rate FROM latest GROUP BY team_id "
        "ORDER BY attrition_rate DESC NULLS LAST, team_id LIMIT 5"
    ),
    "top_teams_by_risk": (
        "SELECT team_id, avg(collective_risk) AS collective_risk FROM latest GROUP BY team_id "
        f"ORDER BY {_RISK_ORDER}, team_id LIMIT 12"
    ),
    "top_risk_rows": f"SELECT * FROM latest ORDER BY {_RISK_ORDER}, site, job_family, team_id LIMIT 12",
    "site_values": "SELECT DISTINCT site FROM gold WHERE site IS NOT NULL ORDER BY site",
    "latest_period_rows": "SELECT * FROM latest",
    "previous_period_rows": (
        "SELECT * FROM gold WHERE month = (SELECT max(month) FROM gold "
        "WHERE month < (SELECT max(month) FROM gold))"
    ),
    "risk_components": (
        "SELECT month, site, job_family, team_id, 0.30 * attrition_rate AS attrition_term, "
        "0.25 * (CASE WHEN headcount_planned <> 0 THEN "
        + _c01("(headcount_planned - headcount_actual) / headcount_planned")
        + " ELSE 0.0 END) AS gap_term, 0.20 * recruitment_tension AS tension_term, "
        "0.15 * " + _c01("1.0 - skill_coverage") + " AS skill_term, 0.05 * absenteeism_rate AS absenteeism_term, "
        "0.05 * " + _c01("1.0 - engagement_score_avg / 100.0") + " AS engagement_term, collective_risk FROM gold"
    ),
    "raw_site_totals": (
        f"SELECT {_label('site', 'Nan')} AS site, coalesce(sum({_num('headcount_actual')}), 0.0) AS headcount_actual, "
        f"coalesce(sum({_num('voluntary_leavers')}), 0.0) AS voluntary_leavers FROM headcount_reports GROUP BY 1"
    ),
    "team_risk_rank_within_site": (
        "SELECT site, team_id, collective_risk, "
        f"CAST(rank() OVER (PARTITION BY site ORDER BY {_RISK_ORDER}) AS INTEGER) AS risk_rank, "
        "count(*) OVER (PARTITION BY site) AS teams_in_site "
        "FROM (SELECT site, team_id, avg(collective_risk) AS collective_risk FROM latest GROUP BY site, team_id)"
    ),
    "top_site_jobs_history": (
        "SELECT site, job_family, coalesce(sum(headcount_actual), 0.0) AS headcount_actual, "
        "coalesce(sum(headcount_planned), 0.0) AS headcount_planned, "
        "coalesce(sum(voluntary_leavers), 0.0) AS voluntary_leavers, avg(recruitment_tension) AS recruitment_tension, "
        "avg(skill_coverage) AS skill_coverage, avg(collective_risk) AS collective_risk, "
        "coalesce(sum(headcount_actual), 0.0) - coalesce(sum(headcount_planned), 0.0) AS headcount_gap "
        f"FROM gold GROUP BY site, job_family ORDER BY {_RISK_ORDER}, site, job_family LIMIT 10"
    ),
    "top_site_jobs_latest": (
        "SELECT site, job_family, coalesce(sum(headcount_actual), 0.0) AS headcount_actual, "
        "coalesce(sum(headcount_planned), 0.0) AS headcount_planned, coalesce(sum(headcount_gap), 0.0) AS headcount_gap, "
        "avg(attrition_rate) AS attrition_rate, avg(recruitment_tension) AS recruitment_tension, "
        "avg(skill_coverage) AS skill_coverage, avg(collective_risk) AS collective_risk, "
        "coalesce(sum(voluntary_leavers), 0.0) AS voluntary_leavers, coalesce(sum(open_positions), 0.0) AS open_positions "
        f"FROM latest GROUP BY site, job_family ORDER BY {_RISK_ORDER}, site, job_family LIMIT 15"
    ),
    "skill_deficit_by_skill": (
        "SELECT skill_name, coalesce(sum(required_people_count), 0.0) AS required, "
        "coalesce(sum(available_people_count), 0.0) AS available, "
        "count(*) FILTER (WHERE available_people_count < required_people_count) AS under_covered_rows, "
        "count(DISTINCT team_id) AS teams, "
        "CASE WHEN coalesce(sum(required_people_count), 0.0) > 0 THEN "
        + _c01("coalesce(sum(available_people_count), 0.0) / coalesce(sum(required_people_count), 0.0)")
        + " ELSE 1.0 END AS coverage "
        "FROM clean_skills WHERE month = (SELECT max(month) FROM gold) GROUP BY skill_name"
    ),
    "join_coverage_report": (
        "SELECT 'gold_rows' AS check_name, count(*) AS row_count FROM gold UNION ALL "
        "SELECT 'gold_rows_without_skills', count(*) FROM w ANTI JOIN s USING (month, team_id) UNION ALL "
        "SELECT 'gold_rows_without_recruitment', count(*) FROM w ANTI JOIN r USING (month, site, job_family) UNION ALL "
        "SELECT 'gold_rows_without_role', count(*) FROM w ANTI JOIN clean_roles USING (job_family) UNION ALL "
        "SELECT 'skill_groups_without_team', count(*) FROM s ANTI JOIN w USING (month, team_id) UNION ALL "
        "SELECT 'recruitment_groups_without_team', count(*) FROM r ANTI JOIN w USING (month, site, job_family)"
    ),
    "openings_double_count_check": (
        "SELECT month, coalesce(g.o, 0.0) AS gold_open_positions, coalesce(t.o, 0.0) AS true_open_positions, "
        "coalesce(m.o, 0.0) AS matched_open_positions FROM "
        "(SELECT month, sum(open_positions) AS o FROM gold GROUP BY month) g "
        "FULL OUTER JOIN (SELECT month, sum(open_positions) AS o FROM r GROUP BY month) t USING (month) "
        "LEFT JOIN (SELECT month, sum(open_positions) AS o FROM r SEMI JOIN gold USING (month, site, job_family) "
        "GROUP BY month) m USING (month)"
    ),
    "export_gold_table": (
        "SELECT month AS mois, site, team_id AS equipe, job_family AS metier, headcount_actual AS effectif_reel, headcount_planned AS effectif_planifie, headcount_gap AS ecart_effectif, attrition_rate AS taux_attrition, voluntary_leavers AS departs_volontaires, open_positions AS recrutements_ouverts, recruitment_tension AS tension_recrutement, skills_available AS competences_critiques_disponibles, skills_required AS competences_critiques_requises, skill_coverage AS couverture_competences_critiques, collective_risk AS indicateur_risque_collectif, engagement_score_avg, training_hours_avg, absenteeism_rate, time_to_fill_days, offer_acceptance_rate, critical_role_flag AS role_critique, skills_under_covered, critical_skill_names FROM gold ORDER BY mois, site, metier, equipe"
    ),
    "reload_published_gold": (
        "SELECT month AS mois, site, team_id AS equipe, job_family AS metier, headcount_actual AS effectif_reel, headcount_planned AS effectif_planifie, headcount_gap AS ecart_effectif, attrition_rate AS taux_attrition, voluntary_leavers AS departs_volontaires, open_positions AS recrutements_ouverts, recruitment_tension AS tension_recrutement, skills_available AS competences_critiques_disponibles, skills_required AS competences_critiques_requises, skill_coverage AS couverture_competences_critiques, collective_risk AS indicateur_risque_collectif, engagement_score_avg, training_hours_avg, absenteeism_rate, time_to_fill_days, offer_acceptance_rate, critical_role_flag AS role_critique, skills_under_covered, critical_skill_names FROM gold"
    ),
    "feature_table": (
        "SELECT month, site, job_family, team_id, voluntary_leavers AS label, headcount_actual, headcount_planned, "
        "headcount_gap, open_positions, recruitment_tension, skill_coverage, engagement_score_avg, training_hours_avg, "
        "absenteeism_rate, time_to_fill_days, offer_acceptance_rate, CAST(critical_role_flag AS DOUBLE) AS critical_role_flag, "
        "CAST(year(month) * 12 + month(month) AS INTEGER) AS month_index FROM gold "
        "WHERE voluntary_leavers IS NOT NULL AND headcount_actual IS NOT NULL AND headcount_planned IS NOT NULL "
        "AND headcount_gap IS NOT NULL AND open_positions IS NOT NULL AND recruitment_tension IS NOT NULL "
        "AND skill_coverage IS NOT NULL AND engagement_score_avg IS NOT NULL AND training_hours_avg IS NOT NULL "
        "AND absenteeism_rate IS NOT NULL AND time_to_fill_days IS NOT NULL AND offer_acceptance_rate IS NOT NULL"
    ),
    "gold_as_of_cutoff": "SELECT * FROM gold",
    "last_twelve_months_trend": (
        "SELECT * FROM (SELECT month, coalesce(sum(headcount_actual), 0.0) AS headcount_actual, "
        "coalesce(sum(headcount_planned), 0.0) AS headcount_planned, coalesce(sum(voluntary_leavers), 0.0) AS voluntary_leavers, "
        "coalesce(sum(open_positions), 0.0) AS open_positions, "
        "coalesce(sum(headcount_actual), 0.0) - coalesce(sum(headcount_planned), 0.0) AS headcount_gap "
        "FROM gold GROUP BY month ORDER BY month DESC LIMIT 12) ORDER BY month"
    ),
    "kpi_period_deltas": (
        "SELECT kpi, month, current, previous, CASE WHEN current IS NULL OR previous IS NULL OR previous = 0 THEN NULL ELSE current - previous END AS delta, CASE WHEN current IS NULL OR previous IS NULL OR previous = 0 THEN 'neutral' WHEN (CASE WHEN kpi IN ('attrition', 'voluntary_leavers', 'recruitment_tension') THEN current - previous < 0 ELSE current - previous >= 0 END) THEN 'positive' ELSE 'negative' END AS status FROM ("
        "SELECT kpi, max(CASE WHEN period = 1 THEN month END) AS month, "
        "max(CASE WHEN period = 1 THEN value END) AS current, "
        "coalesce(max(CASE WHEN period = 2 THEN value END), 0.0) AS previous FROM ("
        "UNPIVOT (SELECT month, CASE WHEN month = (SELECT max(month) FROM gold) THEN 1 ELSE 2 END AS period, coalesce(sum(headcount_actual), 0.0) AS headcount_actual, coalesce(sum(headcount_planned), 0.0) AS headcount_planned, coalesce(sum(headcount_gap), 0.0) AS headcount_gap, coalesce(sum(voluntary_leavers), 0.0) AS voluntary_leavers, sum(voluntary_leavers) / greatest(coalesce(sum(headcount_actual), 0.0), 1.0) AS attrition, avg(coalesce(recruitment_tension, 0.0)) AS recruitment_tension "
        "FROM gold WHERE month = (SELECT max(month) FROM gold) "
        "OR month = (SELECT max(month) FROM gold WHERE month < (SELECT max(month) FROM gold)) GROUP BY month) "
        "ON headcount_actual, headcount_planned, headcount_gap, attrition, voluntary_leavers, recruitment_tension INTO NAME kpi VALUE value) GROUP BY kpi)"
    ),
    "site_kpi_deltas": (
        "SELECT site, kpi, month, current, previous, CASE WHEN current IS NULL OR previous IS NULL OR previous = 0 THEN NULL ELSE current - previous END AS delta, CASE WHEN current IS NULL OR previous IS NULL OR previous = 0 THEN 'neutral' WHEN (CASE WHEN kpi IN ('attrition', 'voluntary_leavers', 'recruitment_tension') THEN current - previous < 0 ELSE current - previous >= 0 END) THEN 'positive' ELSE 'negative' END AS status FROM ("
        "SELECT site, kpi, max(CASE WHEN period = 1 THEN month END) AS month, "
        "max(CASE WHEN period = 1 THEN value END) AS current, "
        "coalesce(max(CASE WHEN period = 2 THEN value END), 0.0) AS previous FROM ("
        "UNPIVOT (SELECT * FROM (SELECT site, month, row_number() OVER (PARTITION BY site ORDER BY month DESC) AS period, "
        "coalesce(sum(headcount_actual), 0.0) AS headcount_actual, coalesce(sum(headcount_planned), 0.0) AS headcount_planned, coalesce(sum(headcount_gap), 0.0) AS headcount_gap, coalesce(sum(voluntary_leavers), 0.0) AS voluntary_leavers, sum(voluntary_leavers) / greatest(coalesce(sum(headcount_actual), 0.0), 1.0) AS attrition, avg(coalesce(recruitment_tension, 0.0)) AS recruitment_tension FROM gold GROUP BY site, month) WHERE period <= 2) "
        "ON headcount_actual, headcount_planned, headcount_gap, attrition, voluntary_leavers, recruitment_tension INTO NAME kpi VALUE value) GROUP BY site, kpi)"
    ),
    "team_skill_coverage_change": (
        "SELECT team_id, month, skills_required, skills_available, skill_coverage, "
        "lag(month) OVER (PARTITION BY team_id ORDER BY month) AS previous_month, "
        "lag(skill_coverage) OVER (PARTITION BY team_id ORDER BY month) AS previous_coverage, "
        "skill_coverage - lag(skill_coverage) OVER (PARTITION BY team_id ORDER BY month) AS coverage_change FROM "
        "(SELECT *, CASE WHEN skills_required > 0 THEN least(greatest(skills_available / skills_required, 0), 1) ELSE 1.0 END AS skill_coverage "
        "FROM (SELECT team_id, CAST(date_trunc('month', month) AS DATE) AS month, sum(skills_required) AS skills_required, "
        "sum(skills_available) AS skills_available FROM s GROUP BY ALL))"
    ),
    "site_understaffing_trend": (
        "SELECT site, month, headcount_actual, headcount_planned, headcount_actual - headcount_planned AS headcount_gap, "
        "(headcount_actual - headcount_planned) / nullif(headcount_planned, 0) AS gap_share, "
        "avg((headcount_actual - headcount_planned) / nullif(headcount_planned, 0)) OVER "
        "(PARTITION BY site ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_gap_share "
        "FROM (SELECT site, CAST(date_trunc('month', month) AS DATE) AS month, coalesce(sum(headcount_actual), 0.0) AS headcount_actual, "
        "coalesce(sum(headcount_planned), 0.0) AS headcount_planned FROM gold GROUP BY ALL)"
    ),
    "team_attrition_streaks": (
        "SELECT b.site, b.team_id, CAST(b.n AS BIGINT) AS longest_streak_months, "
        "make_date(CAST(floor((b.s - 1) / 12) AS INTEGER), CAST((b.s - 1) % 12 + 1 AS INTEGER), 1) AS streak_start, "
        "make_date(CAST(floor((b.e - 1) / 12) AS INTEGER), CAST((b.e - 1) % 12 + 1 AS INTEGER), 1) AS streak_end, "
        "CAST(b.months_above AS BIGINT) AS months_above, CAST(r.months_reported AS BIGINT) AS months_reported FROM "
        "(SELECT site, team_id, arg_max(n, (n, s)) AS n, arg_max(s, (n, s)) AS s, arg_max(e, (n, s)) AS e, "
        " sum(n) AS months_above FROM "
        " (SELECT site, team_id, isl, min(mi) AS s, max(mi) AS e, count(*) AS n FROM "
        "  (SELECT *, mi - row_number() OVER (PARTITION BY site, team_id ORDER BY mi) AS isl FROM "
        "   (SELECT site, team_id, year(month) * 12 + month(month) AS mi, avg(attrition_rate) AS a "
        "    FROM gold GROUP BY site, team_id, mi) WHERE a > 0.1) "
        "  GROUP BY site, team_id, isl) "
        " GROUP BY site, team_id) b "
        "JOIN (SELECT site, team_id, count(*) AS months_reported FROM "
        " (SELECT DISTINCT site, team_id, year(month) * 12 + month(month) AS mi FROM gold) "
        " GROUP BY site, team_id) r USING (site, team_id)"
    ),
    "recruitment_lead_time_by_site": (
        "SELECT site, job_family, coalesce(sum(open_positions), 0.0) AS open_positions, "
        "avg(time_to_fill_days) AS time_to_fill_days, avg(offer_acceptance_rate) AS offer_acceptance_rate, "
        "count(DISTINCT date_trunc('month', month)) AS months_reported FROM r GROUP BY site, job_family"
    ),
    "first_close_restatement": (
        "SELECT month, "
        "coalesce(sum(headcount_actual) FILTER (WHERE received_at < close), 0.0) AS actual_at_close, "
        "coalesce(sum(headcount_actual), 0.0) AS actual_final, "
        "coalesce(sum(voluntary_leavers) FILTER (WHERE received_at < close), 0.0) AS leavers_at_close, "
        "coalesce(sum(voluntary_leavers), 0.0) AS leavers_final, "
        "count(*) FILTER (WHERE received_at >= close) AS rows_after_close "
        "FROM (SELECT *, make_timestamp(year(c), month(c), 1, 0, 0, 0.0) AS close "
        "FROM (SELECT *, date_trunc('month', month) + INTERVAL 2 MONTH AS c FROM clean_headcount)) GROUP BY month"
    ),
}


def _violations_sql() -> str:
    rules = {
        "headcount_actual_negative": ("headcount_reports", f"{_num('headcount_actual')} < 0"),
        "absenteeism_out_of_range": (
            "headcount_reports", f"NOT coalesce({_num('absenteeism_rate')} BETWEEN 0 AND 1, false)"),
        "coverage_out_of_range": (
            "headcount_reports", f"NOT coalesce({_num('critical_skill_coverage_rate')} BETWEEN 0 AND 1, false)"),
        "acceptance_out_of_range": (
            "recruitment_reports", f"NOT coalesce({_num('offer_acceptance_rate')} BETWEEN 0 AND 1, false)"),
        "required_people_negative": ("skill_reports", f"{_num('required_people_count')} < 0"),
    }
    parts = [
        f"SELECT '{name}' AS rule_name, count(*) FILTER (WHERE {cond}) AS violations FROM {table}"
        for name, (table, cond) in rules.items()
    ]
    return " UNION ALL ".join(parts)


STANDALONE: dict[str, str] = {
    "violations_by_rule": f"SELECT * FROM ({_violations_sql()}) ORDER BY violations DESC, rule_name",
    "label_normalization_map": " UNION ALL ".join(
        f"SELECT '{t}' AS source_table, '{c}' AS column_name, {c} AS raw_value, "
        f"{_label(c, m)} AS normalized_value, count(*) AS row_count FROM {t} GROUP BY {c}"
        for t, c, m in (
            ("headcount_reports", "site", "Inconnu"),
            ("headcount_reports", "job_family", "Inconnu"),
            ("recruitment_reports", "site", "Inconnu"),
            ("recruitment_reports", "job_family", "Inconnu"),
            ("skill_reports", "skill_name", "Nan"),
            ("job_roles", "job_family", "Inconnu"),
        )
    ),
    "report_arrival_lag": " UNION ALL ".join(
        f"SELECT '{t}' AS source_table, CAST(m AS DATE) AS month, count(*) AS row_count, min(received_at) AS first_received_at, "
        f"max(received_at) AS last_received_at, count(*) FILTER (WHERE received_at >= "
        f"make_timestamp(year(m + INTERVAL 2 MONTH), month(m + INTERVAL 2 MONTH), 1, 0, 0, 0.0)) AS late_rows "
        f"FROM (SELECT {_month('month')} AS m, timezone('UTC', received_at) AS received_at FROM {t}) "
        f"WHERE m IS NOT NULL GROUP BY m"
        for t in ("headcount_reports", "skill_reports", "recruitment_reports")
    ),
}


_RAW_COLUMNS = {
    "headcount_reports": (
        "month", "site", "job_family", "team_id", "headcount_actual", "headcount_planned",
        "voluntary_leavers", "engagement_score_avg", "training_hours_avg", "absenteeism_rate",
        "critical_skill_coverage_rate", "received_at",
    ),
    "skill_reports": (
        "month", "team_id", "skill_name", "required_people_count", "available_people_count", "received_at",
    ),
    "recruitment_reports": (
        "month", "site", "job_family", "open_positions", "time_to_fill_days", "offer_acceptance_rate",
        "received_at",
    ),
    "job_roles": ("job_family", "critical_role_flag"),
}


def _anomaly_sql(table: str) -> str:
    def lt0(c):
        return f"CAST(coalesce({_num(c)} < 0, false) AS INTEGER)"

    def outside(c, lo, hi):
        return f"CAST(NOT coalesce({_num(c)} BETWEEN {lo} AND {hi}, false) AS INTEGER)"

    terms = {
        "headcount_reports": [lt0("headcount_actual"), lt0("headcount_planned"), lt0("voluntary_leavers"),
                              outside("engagement_score_avg", 0, 100), outside("absenteeism_rate", 0, 1),
                              outside("critical_skill_coverage_rate", 0, 1)],
        "skill_reports": [lt0("required_people_count"), lt0("available_people_count")],
        "recruitment_reports": [lt0("open_positions"), lt0("time_to_fill_days"),
                                outside("offer_acceptance_rate", 0, 1)],
    }.get(table, ["0"])
    return " + ".join(terms)


def _quality_row_sql(table: str) -> str:
    from teamlens.operators.quality import rules_applied

    cols = _RAW_COLUMNS[table]
    missing = " + ".join(
        f"CAST({c} IS NULL AS INTEGER)" if c == "received_at" else f"CAST({_missing(c)} AS INTEGER)"
        for c in cols
    )
    canon = ", ".join(
        f"'{c}': {c}" if c == "received_at" else f"'{c}': CASE WHEN {_missing(c)} THEN NULL ELSE {c} END"
        for c in cols
    )
    n = len(cols)
    return (
        f"SELECT '{table}' AS source_table, rows AS row_count, CAST({n} AS BIGINT) AS column_count, "
        f"missing AS missing_values, rows - distinct_rows AS duplicate_rows, anomalies, "
        f"round_even(greatest(0.0, 100.0 - missing / greatest(rows * {n}, 1) * 50.0 - (rows - distinct_rows) * 0.2 "
        f"- anomalies * 0.05), 2) AS quality_score, '{rules_applied(table)}' AS rules_applied FROM ("
        f"SELECT count(*) AS rows, CAST(coalesce(sum({missing}), 0) AS BIGINT) AS missing, "
        f"CAST(count(DISTINCT {{{canon}}}) AS BIGINT) AS distinct_rows, "
        f"CAST(coalesce(sum({_anomaly_sql(table)}), 0) AS BIGINT) AS anomalies FROM {table})"
    )


QUALITY_REPORT = " UNION ALL ".join(_quality_row_sql(t) for t in _RAW_COLUMNS)


def _repeats_row_sql(table: str) -> str:
    cols = ", ".join(_RAW_COLUMNS[table])
    if "received_at" in _RAW_COLUMNS[table]:
        others = ", ".join(c for c in _RAW_COLUMNS[table] if c != "received_at")
        resent = (
            f"(SELECT count(*) FROM (SELECT {others} FROM (SELECT DISTINCT {cols} FROM {table}) "
            f"GROUP BY ALL HAVING count(received_at) >= 2))"
        )
    else:
        resent = "0"
    return (
        f"SELECT '{table}' AS source_table, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows, "
        f"count(*) FILTER (WHERE n >= 2) AS repeated_groups, CAST(sum(n) - count(*) AS BIGINT) AS extra_copies, "
        f"CAST(coalesce(max(n), 1) AS BIGINT) AS max_copies, CAST({resent} AS BIGINT) AS resent_groups "
        f"FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY ALL)"
    )


_NUMERIC_RAW = (
    "headcount_actual", "headcount_planned", "voluntary_leavers", "engagement_score_avg", "training_hours_avg",
    "absenteeism_rate", "critical_skill_coverage_rate", "required_people_count", "available_people_count",
    "open_positions", "time_to_fill_days", "offer_acceptance_rate", "critical_role_flag",
)


def _profile_row_sql(table: str, column: str) -> str:
    if column == "received_at":
        dtype, miss, bad, text = "timestamp", f"{column} IS NULL", "false", f"CAST({column} AS VARCHAR)"
    else:
        dtype, miss, text = "string", _missing(column), column
        if column == "month":
            bad = f"NOT {miss} AND {_month(column)} IS NULL"
        elif column == "team_id":
            bad = f"NOT {miss} AND {_team(column)} IS NULL"
        elif column in _NUMERIC_RAW:
            bad = f"NOT {miss} AND {_num(column)} IS NULL"
        else:
            bad = "false"
    return (
        f"SELECT '{table}' AS source_table, '{column}' AS column_name, '{dtype}' AS data_type, "
        f"count(*) AS row_count, count(*) FILTER (WHERE {miss}) AS missing_count, "
        f"count(*) FILTER (WHERE {bad}) AS unparseable_count, "
        f"count(DISTINCT CASE WHEN {miss} THEN NULL ELSE {text} END) AS distinct_count FROM {table}"
    )

STANDALONE_QUALITY: dict[str, str] = {
    "data_quality_report": QUALITY_REPORT,
    "duplicate_rows_summary": " UNION ALL ".join(_repeats_row_sql(t) for t in _RAW_COLUMNS),
    "column_profile": " UNION ALL ".join(
        _profile_row_sql(t, c) for t, cols in _RAW_COLUMNS.items() for c in cols
    ),
    "quality_by_source": (
        "SELECT source_table, CAST(sum(missing_values) AS BIGINT) AS missing_values, "
        "CAST(sum(duplicate_rows) AS BIGINT) AS duplicate_rows, avg(quality_score) AS quality_score "
        f"FROM ({QUALITY_REPORT}) GROUP BY source_table"
    ),
}


def _dictionary_sql() -> str:
    from teamlens.operators.dictionary import DICTIONARY, OWNER

    rules = {
        "mois": "month IS NULL",
        "equipe": "team_id IS NULL",
        "site": f"site <> {_label('site')}",
        "metier": f"job_family <> {_label('job_family')}",
        "effectif_reel": "headcount_actual < 0",
        "effectif_planifie": "headcount_planned < 0",
        "recrutements_ouverts": "open_positions < 0",
        "competences_critiques_disponibles": "skills_available < 0",
        "ecart_effectif": "headcount_gap <> headcount_actual - headcount_planned",
        "departs_volontaires": "voluntary_leavers > headcount_actual",
        "taux_attrition": "attrition_rate < 0 OR attrition_rate > 1",
        "tension_recrutement": "recruitment_tension < 0 OR recruitment_tension > 1",
        "couverture_competences_critiques": "skill_coverage < 0 OR skill_coverage > 1",
        "indicateur_risque_collectif": "collective_risk < 0 OR collective_risk > 1",
        "role_critique": "critical_role_flag NOT IN (0, 1)",
    }

    def text(v: str) -> str:
        return "'" + v.replace("'", "''") + "'"

    return " UNION ALL ".join(
        f"SELECT {text(d.export_name)} AS column_name, {text(d.rule)} AS rule, {text(d.definition)} AS definition, "
        f"{text(d.unit)} AS unit, {text(OWNER)} AS owner, {text(d.caveat)} AS caveat, "
        f"count(*) FILTER (WHERE {rules[d.export_name]}) AS violations FROM gold"
        for d in DICTIONARY
    )


def reference_sql(name: str) -> str | None:
    """The reference SQL of one query, or None when SQL cannot state its result."""
    if name in STANDALONE:
        return STANDALONE[name]
    if name in STANDALONE_QUALITY:
        return STANDALONE_QUALITY[name]
    if name == "data_dictionary_check":
        return GOLD_VIEWS + _dictionary_sql()
    if name == "quality_summary":
        return GOLD_VIEWS + (
            "SELECT avg(quality_score) AS mean_quality_score, CAST(sum(missing_values) AS BIGINT) AS total_missing, "
            "CAST(sum(duplicate_rows) AS BIGINT) AS total_duplicates, CAST(sum(anomalies) AS BIGINT) AS total_anomalies, "
            f"(SELECT count(*) FROM gold) AS gold_rows FROM ({QUALITY_REPORT})"
        )
    if name in QUERIES:
        return GOLD_VIEWS + QUERIES[name]
    if name in STAFFING_QUERIES:
        return GOLD_VIEWS + STAFFING_QUERIES[name]
    return None


def all_reference_sql() -> dict[str, str]:
    """Reference SQL for every query that has one."""
    names = (
        list(QUERIES) + list(STAFFING_QUERIES) + list(STANDALONE) + list(STANDALONE_QUALITY)
        + ["quality_summary", "data_dictionary_check"]
    )
    return {n: reference_sql(n) for n in names}
