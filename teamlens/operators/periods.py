"""Selecting the latest and previous reporting periods of the gold table.

The latest month is a scalar subquery (``max(month)``), not a collected
value: Spark evaluates it once, and because ``month`` is a grouping key of
every consolidation, the resulting equality filter is pushed below the
aggregations and joins, so only that month's report rows are consolidated.
The medians used to fill gold stay computed over all months: they sit in a
separate subquery that the filter does not reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL_SITES = "Tous"
ANCHORS = ("view", "global")


def filter_site(gold: DataFrame, site: str | None = ALL_SITES) -> DataFrame:
    """Rows of one normalised site; ``'Tous'`` (or None) keeps every site."""
    if site is None or site == ALL_SITES:
        return gold
    return gold.filter(F.col("site") == F.lit(site))


def latest_month(df: DataFrame) -> Column:
    """Greatest month of ``df`` as a scalar-subquery column."""
    return df.select(F.max("month")).scalar()


def latest_period_rows(
    gold: DataFrame, site: str | None = ALL_SITES, anchor: str = "view"
) -> DataFrame:
    """Gold rows of the latest month, optionally for one site.

    ``anchor='view'`` filters the site first and takes that site's latest month;
    ``anchor='global'`` takes gold's latest month over all sites and then the
    site's rows of it, which may be none.
    """
    if anchor not in ANCHORS:
        raise ValueError(f"anchor must be one of {ANCHORS}, got {anchor!r}")
    if anchor == "view":
        view = filter_site(gold, site)
        return view.filter(F.col("month") == latest_month(view))
    return filter_site(gold.filter(F.col("month") == latest_month(gold)), site)


def recent_months(view: DataFrame, n: int = 2) -> Column:
    """The ``n`` greatest distinct months of ``view``, newest first, as one scalar subquery.

    One pass yields both the latest and the previous month. The set of
    distinct months is bounded by the calendar, and each task contributes its
    own distinct months only (partial aggregation).
    """
    return view.select(F.slice(F.sort_array(F.collect_set("month"), asc=False), 1, n)).scalar()


def previous_month(view: DataFrame) -> Column:
    """Greatest month strictly before the latest present one (null if none)."""
    return F.try_element_at(recent_months(view), F.lit(2))


def previous_period_rows(gold: DataFrame, site: str | None = ALL_SITES) -> DataFrame:
    """Gold rows of the month before the latest present one (not necessarily the calendar month before)."""
    view = filter_site(gold, site)
    return view.filter(F.col("month") == previous_month(view))
