"""Workforce analytics on Spark.

Audits and cleans monthly headcount, skill and recruitment extracts, joins
them into one team-level gold table of staffing gaps, attrition, recruitment
tension, skill coverage and a collective risk index, and derives summaries,
trends, rankings, data-quality audits and models of voluntary departures.
All analysis stays at team, site or job-family level; no individual is scored.

Entry points:

- ``teamlens.jobs``: one function per query, ``(spark, source_dir) -> DataFrame``.
- ``teamlens.operators``: the DataFrame-to-DataFrame building blocks.
- ``teamlens.plans``: batch refresh and as-of rebuilds that publish outputs.
- ``teamlens.streaming``: incremental gold and quality maintenance.
"""

__version__ = "0.1.0"
