"""Reference SQL (DuckDB dialect) of the staffing analyses, the revisions and the quarantine.

Each statement continues the common table expressions of ``reference_sql.GOLD_VIEWS``.
"""

from __future__ import annotations

_MONTHLY = "SELECT site, date_trunc('month', month)::DATE AS m, sum(headcount_actual) AS people FROM w GROUP BY ALL"
_NUMBER = "(year(m) * 12 + month(m))"

SITE_HEADCOUNT_FORECAST = f"""
, monthly AS ({_MONTHLY}),
coming AS (SELECT (max(m) + INTERVAL 1 MONTH)::DATE AS f FROM monthly),
fitted AS (
  SELECT site, regr_slope(people, {_NUMBER}) AS slope, regr_intercept(people, {_NUMBER}) AS start,
         count(*) AS n, max(m) AS last_month, arg_max(people, m) AS last_headcount
  FROM monthly GROUP BY site
)
SELECT site, f AS forecast_month,
       greatest(CASE WHEN n = 1 THEN last_headcount ELSE start + slope * (year(f) * 12 + month(f)) END, 0.0) AS forecast_headcount,
       n AS months_used, last_month, last_headcount
FROM fitted, coming
"""

SMALL_GROUP_MASKED_RELEASE = """
, groups AS (
  SELECT month, site, job_family, sum(headcount_actual) AS a, sum(voluntary_leavers) AS l FROM w GROUP BY ALL
),
lone AS (SELECT month, site FROM groups WHERE a < 5 GROUP BY ALL HAVING count(*) = 1),
partner AS (
  SELECT month, site, arg_min(job_family, (a, job_family)) AS job_family
  FROM groups JOIN lone USING (month, site) WHERE a >= 5 GROUP BY ALL
),
told AS (
  SELECT g.*, a < 5 OR p.job_family IS NOT NULL AS masked
  FROM groups g LEFT JOIN partner p USING (month, site, job_family)
)
SELECT month, site, job_family, CASE WHEN NOT masked THEN a END AS headcount_actual,
       CASE WHEN NOT masked THEN l END AS voluntary_leavers,
       CASE WHEN NOT masked THEN CASE WHEN a = 0 THEN 0.0 ELSE l / a END END AS attrition, masked
FROM told
"""

TEAM_ASSIGNMENT_CONFLICTS = """
, pairs AS (SELECT team_id, site, job_family, count(*) AS n FROM w GROUP BY ALL),
home AS (
  SELECT team_id, site AS home_site, job_family AS home_job_family FROM pairs
  QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY n DESC, site, job_family) = 1
)
SELECT month, team_id, site, job_family, headcount_actual, home_site, home_job_family,
       EXISTS (SELECT 1 FROM w AS h WHERE h.team_id = w.team_id AND h.month = w.month
               AND h.site = home_site AND h.job_family = home_job_family) AS also_at_home
FROM w JOIN home USING (team_id) WHERE (site, job_family) <> (home_site, home_job_family)
"""

SKILL_COVER_WITHIN_SITE = """
, now AS (SELECT team_id, site, sum(headcount_actual) AS a FROM w WHERE month = (SELECT max(month) FROM w) GROUP BY ALL),
home AS (SELECT team_id, site FROM now QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY a DESC, site) = 1),
need AS (
  SELECT team_id, skill_name, coalesce(sum(required_people_count), 0) - coalesce(sum(available_people_count), 0) AS short
  FROM clean_skills WHERE month = (SELECT max(month) FROM w) AND skill_name NOT IN ('Nan', '') GROUP BY ALL
),
sums AS (
  SELECT site, skill_name, count(*) AS teams, coalesce(sum(short) FILTER (WHERE short > 0), 0.0) AS shortage,
         coalesce(-sum(short) FILTER (WHERE short < 0), 0.0) AS surplus
  FROM need JOIN home USING (team_id) GROUP BY ALL
)
SELECT *, least(shortage, surplus) AS coverable, shortage - least(shortage, surplus) AS missing_people FROM sums
"""

SITE_ATTRITION_STRUCTURE_EFFECT = """
, y AS (SELECT CAST(year(month) AS INTEGER) AS year, site, job_family, headcount_actual AS a, voluntary_leavers AS l FROM w),
family AS (SELECT year, job_family, CASE WHEN sum(a) > 0 THEN sum(l) / sum(a) ELSE 0 END AS rate FROM y GROUP BY ALL),
overall AS (SELECT year, CASE WHEN sum(a) > 0 THEN sum(l) / sum(a) ELSE 0 END AS o FROM y GROUP BY ALL),
own AS (
  SELECT year, site, sum(l) / sum(a) AS attrition, sum(a * rate) / sum(a) AS expected
  FROM y JOIN family USING (year, job_family) GROUP BY ALL HAVING sum(a) > 0
)
SELECT year, site, attrition, o AS overall_attrition, expected AS expected_attrition, expected - o AS structure_effect,
       attrition - expected AS own_effect
FROM own JOIN overall USING (year)
"""

MISSING_TEAM_REPORTS = """
, present AS (SELECT DISTINCT team_id, date_trunc('month', month)::DATE AS m FROM w),
span AS (
  SELECT team_id, unnest(generate_series(min(m), (SELECT max(m) FROM present), INTERVAL 1 MONTH))::DATE AS m
  FROM present GROUP BY team_id
),
absent AS (
  SELECT team_id, m, year(m) * 12 + month(m) - row_number() OVER (PARTITION BY team_id ORDER BY m) AS run
  FROM span ANTI JOIN present USING (team_id, m)
),
runs AS (SELECT team_id, min(m) AS first_missing_month, max(m) AS last_missing_month, count(*) AS months_missing FROM absent GROUP BY team_id, run),
people AS (SELECT team_id, date_trunc('month', month)::DATE AS m, site, sum(headcount_actual) AS a FROM w GROUP BY ALL),
before AS (SELECT team_id, m, sum(a) AS last_headcount, first(site ORDER BY a DESC, site) AS last_site FROM people GROUP BY ALL)
SELECT team_id, first_missing_month, last_missing_month, months_missing, last_site, last_headcount,
       last_missing_month = (SELECT max(m) FROM present) AS still_missing
FROM runs JOIN before USING (team_id) WHERE m = first_missing_month - INTERVAL 1 MONTH
"""

HIRING_PLAN = """
, staff AS (
  SELECT site, job_family, date_trunc('month', month)::DATE AS m, sum(headcount_actual) AS a, sum(headcount_planned) AS p,
         sum(voluntary_leavers) AS l FROM w GROUP BY ALL
),
bounds AS (SELECT max(m) AS hi, max(m) - INTERVAL 11 MONTH AS lo FROM staff),
leaving AS (SELECT site, job_family, avg(l) AS monthly_leavers FROM staff, bounds WHERE m BETWEEN lo AND hi GROUP BY ALL),
hiring AS (
  SELECT site, job_family, coalesce(sum(open_positions) FILTER (WHERE date_trunc('month', month) = hi), 0.0) AS o, avg(time_to_fill_days) AS d
  FROM r, bounds WHERE date_trunc('month', month) BETWEEN lo AND hi GROUP BY ALL
),
plan AS (
  SELECT site, job_family, a, p, coalesce(o, 0.0) AS o, monthly_leavers, coalesce(d, median_time_to_fill_days) AS d
  FROM staff JOIN bounds ON m = hi JOIN leaving USING (site, job_family) LEFT JOIN hiring USING (site, job_family), medians
)
SELECT site, job_family, a AS headcount_actual, p AS headcount_planned, o AS open_positions, monthly_leavers, d AS time_to_fill_days,
       monthly_leavers * 12 * d / 365 AS expected_leavers,
       CASE WHEN d IS NOT NULL THEN greatest(p - a + monthly_leavers * 12 * d / 365 - o, 0.0) END AS positions_to_open
FROM plan
"""

QUARTERLY_SCOPE_REPORT = """
, dated AS (
  SELECT *, date_trunc('month', month)::DATE AS m, 'T' || quarter(month) || ' ' || year(month) AS quarter FROM gold
  UNION ALL SELECT *, date_trunc('month', month)::DATE, 'Tous' FROM gold
),
scoped AS (
  SELECT 'Tous' AS scope, 'Tous' AS member, * FROM dated UNION ALL SELECT 'Sites', site, * FROM dated
  UNION ALL SELECT 'Métiers', job_family, * FROM dated UNION ALL SELECT 'Équipes', CAST(team_id AS VARCHAR), * FROM dated
),
ends AS (SELECT quarter, max(m) AS e FROM dated GROUP BY quarter)
SELECT quarter, scope, member, coalesce(sum(headcount_actual) FILTER (WHERE m = e), 0.0) AS headcount_actual,
       coalesce(sum(headcount_planned) FILTER (WHERE m = e), 0.0) AS headcount_planned,
       coalesce(sum(headcount_actual - headcount_planned) FILTER (WHERE m = e), 0.0) AS headcount_gap,
       sum(voluntary_leavers) AS voluntary_leavers, sum(voluntary_leavers) / greatest(sum(headcount_actual), 1.0) AS attrition,
       avg(recruitment_tension) AS recruitment_tension, avg(skill_coverage) AS skill_coverage, avg(collective_risk) AS collective_risk
FROM scoped JOIN ends USING (quarter) GROUP BY ALL
"""

_FIGURES = ("headcount_actual", "headcount_planned", "voluntary_leavers", "open_positions", "skills_required", "skills_available")


def _version(name: str, condition: str) -> str:
    return f"""
{name}_s AS (SELECT month, team_id, sum(required_people_count) AS rq, sum(available_people_count) AS av FROM clean_skills WHERE {condition} GROUP BY ALL),
{name}_r AS (SELECT month, site, job_family, sum(open_positions) AS op FROM clean_recruitment WHERE {condition} GROUP BY ALL),
{name}_w AS (
  SELECT month, site, job_family, team_id, coalesce(sum(headcount_actual), 0.0) AS headcount_actual,
         coalesce(sum(headcount_planned), 0.0) AS headcount_planned, coalesce(sum(voluntary_leavers), 0.0) AS voluntary_leavers
  FROM clean_headcount WHERE {condition} GROUP BY ALL
),
{name} AS (
  SELECT t.*, coalesce(op, 0.0) AS open_positions, coalesce(rq, 0.0) AS skills_required, coalesce(av, 0.0) AS skills_available
  FROM {name}_w t LEFT JOIN {name}_s USING (month, team_id) LEFT JOIN {name}_r USING (month, site, job_family)
)"""


GOLD_CHANGES_BETWEEN_CUTOFFS = (
    f", {_version('old', "received_at <= TIMESTAMP '2026-12-01 00:00:00'")}, {_version('new', 'true')} "
    "SELECT n.month, n.site, n.job_family, n.team_id, CASE WHEN o.month IS NULL THEN 'new' ELSE 'revised' END AS change, "
    + ", ".join(f"o.{c} AS {c}_before, n.{c} AS {c}_after" for c in _FIGURES)
    + " FROM new n LEFT JOIN old o USING (month, site, job_family, team_id) WHERE o.month IS NULL OR "
    + " OR ".join(f"abs(n.{c} - o.{c}) > 1e-9 * greatest(abs(n.{c}), abs(o.{c}))" for c in _FIGURES)
)

STAFFING_QUERIES = {
    "site_headcount_forecast": SITE_HEADCOUNT_FORECAST,
    "small_group_masked_release": SMALL_GROUP_MASKED_RELEASE,
    "team_assignment_conflicts": TEAM_ASSIGNMENT_CONFLICTS,
    "skill_cover_within_site": SKILL_COVER_WITHIN_SITE,
    "site_attrition_structure_effect": SITE_ATTRITION_STRUCTURE_EFFECT,
    "missing_team_reports": MISSING_TEAM_REPORTS,
    "hiring_plan": HIRING_PLAN,
    "quarterly_scope_report": QUARTERLY_SCOPE_REPORT,
    "gold_changes_between_cutoffs": GOLD_CHANGES_BETWEEN_CUTOFFS,
}
