"""DataFrame-to-DataFrame operators: cleaning, consolidation, gold, KPIs, quality, models."""
