"""Checked releases of gold, model input drift, and scoring from a stored model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from teamlens import jobs
from teamlens.operators import drift, modeling, saved_model
from teamlens.operators.gold import GoldBuild
from teamlens.plans import release
from teamlens.sources import published
from teamlens.sources.raw import RawSources

from .conftest import MICRO_ROLES, raw_frame


@pytest.fixture(scope="module")
def features(spark, data_dir):
    return jobs.feature_table(spark, f"{data_dir}/sf0.001").checkpoint()


def changed(micro, **tables) -> RawSources:
    return RawSources(**{name: tables.get(name, getattr(micro, name)) for name in ("headcount", "skills", "recruitment", "roles")})


def test_only_valid_gold_replaces_the_release(spark, micro, scratch):
    base = f"{scratch}/gold_release"
    good = release.publish_gold_if_valid(GoldBuild(micro), base).collect()
    assert len(good) == 7 and all(r["passed"] and r["released"] for r in good)
    schema = GoldBuild(micro).gold.schema
    first = sorted(map(str, published.read_published(spark, base, schema).collect()))
    # Made-up faults: a role label held twice, and a source without rows.
    twice = changed(micro, roles=raw_frame(spark, "job_roles", MICRO_ROLES + " it ,1\n"))
    missing = changed(micro, skills=micro.skills.limit(0))
    for sources, broken in ((twice, {"gold_rows", "headcount_actual", "headcount_planned", "voluntary_leavers"}), (missing, {"skills_latest"})):
        checks = release.publish_gold_if_valid(GoldBuild(sources), base).collect()
        assert {r["check_name"] for r in checks if not r["passed"]} == broken
        assert not any(r["released"] for r in checks)
        assert sorted(map(str, published.read_published(spark, base, schema).collect())) == first


def test_empty_sources_are_not_released(spark, micro, scratch):
    empty = RawSources(*(getattr(micro, t).limit(0) for t in ("headcount", "skills", "recruitment", "roles")))
    checks = {r["check_name"]: r for r in release.publish_gold_if_valid(GoldBuild(empty), f"{scratch}/gold").collect()}
    assert not checks["gold_rows"]["passed"] and not checks["gold_rows"]["released"]
    assert not published.has_commit(spark, f"{scratch}/gold")


def test_drift_matches_brute_force(features):
    rows = features.toPandas()
    month = rows["month"].map(lambda d: (d.year, d.month))
    new, old = rows[month == month.max()], rows[month < month.max()]
    found = {r["feature"]: r for r in drift.model_input_drift(features).collect()}
    assert len(found) == 14 and "month_index" not in found
    for name in drift.NUMERIC:
        values = np.unique(rows[name])
        shares = [np.searchsorted(np.sort(part[name]), values, "right") / len(part) for part in (new, old)]
        assert found[name]["distance"] == pytest.approx(np.abs(shares[0] - shares[1]).max(), abs=1e-9)
        assert found[name]["latest_mean"] == pytest.approx(new[name].mean()) and found[name]["earlier_mean"] == pytest.approx(old[name].mean())
    for name in modeling.CATEGORIES:
        shares = [part[name].value_counts(normalize=True) for part in (new, old)]
        assert found[name]["distance"] == pytest.approx(shares[0].sub(shares[1], fill_value=0).abs().sum() / 2, abs=1e-9)


def test_drift_order_and_edge_cases(features):
    constant = features.withColumn("open_positions", F.lit(3.0))
    found = drift.model_input_drift(constant).collect()
    assert [(-r["distance"], r["feature"]) for r in found] == sorted((-r["distance"], r["feature"]) for r in found)
    assert {r["feature"]: r["distance"] for r in found}["open_positions"] == 0
    for rows in (features.limit(0), features.filter(F.col("month") == features.select(F.max("month")).scalar())):
        alone = drift.model_input_drift(rows).collect()
        assert len(alone) == 14 and all(r["distance"] is None and r["earlier_mean"] is None for r in alone)


def test_stored_model_scores_the_latest_month(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    with pytest.raises(published.OutputUnreadable, match="no leavers model"):
        jobs.score_latest_month(spark, source, scratch)
    first = jobs.score_month_with_saved_model(spark, source, scratch)
    rows = first.toPandas()
    label_means = jobs.feature_table(spark, source).filter(F.col("month") < rows["month"].min()).agg(F.avg("label")).first()[0]
    assert len(rows) and rows["month"].map(lambda d: (d.year, d.month)).nunique() == 1 and (rows["prediction"] >= 0).all()
    error = (rows["prediction"] - rows["label"]).abs().mean()
    assert error <= 1.25 * (rows["label"] - label_means).abs().mean() + 1
    again = jobs.score_latest_month(spark, source, scratch)
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect()))


@pytest.mark.parametrize("name", modeling.MODELS)
def test_each_kind_of_model_is_stored_whole(spark, features, scratch, monkeypatch, name):
    monkeypatch.setattr(modeling, "FOREST_TREES", 3)
    monkeypatch.setattr(modeling, "feature_table", lambda rows: rows)
    models = modeling.LeaversModels(features)
    models.selected_name = name
    assert saved_model.save_selected_model(models, scratch) == name
    unseen = features.limit(20).withColumn("site", F.lit("A site opened since"))
    scored = saved_model.load_saved_model(spark, scratch).score(unseen).toPandas()
    expected = models.predict(unseen, name).toPandas()
    assert len(scored) == 20 and np.allclose(np.sort(scored["prediction"]), np.sort(expected["prediction"]))
