"""Folds that keep groups together, and the comparison of settings, on small and made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from cropscope import jobs
from cropscope.plans import model, tuning

SMALL = model.BoostingParams(n_trees=6, max_depth=2)


@pytest.mark.parametrize("sizes", [{1: 3}, {1: 57, 2: 9}, {40: 1, 7: 3, 1: 20}, {9: 5, 3: 1}, {}])
def test_dealt_groups_leave_folds_within_one_group(sizes):
    filled = [0] * 5
    for size, (first, turns) in tuning._deal(sizes, 5).items():
        for i in range(sizes[size]):
            filled[first[i] if i < len(first) else turns[(i - len(first)) % 5]] += size
    assert max(filled) - min(filled) <= max(sizes, default=0)


def test_groups_stay_together_and_classes_balanced(spark):
    rng = random.Random(4)
    rows = [(f"ID_{i}", p, p % 2) for i, p in enumerate(int(rng.paretovariate(0.8)) % 60 for _ in range(500))]
    df = spark.createDataFrame(rows, "ID string, point_id long, label int")
    got = tuning.grouped_folds(df, "point_id").collect()
    assert len(got) == 500 and len({(r["point_id"], r["fold"]) for r in got}) == len({p for _, p, _ in rows})
    for label in (0, 1):
        sizes = [sum(r["fold"] == f and r["label"] == label for r in got) for f in range(5)]
        points = [p for _, p, _ in rows if p % 2 == label]
        assert max(sizes) - min(sizes) <= max(map(points.count, set(points)))
    again = tuning.grouped_folds(df.orderBy(F.rand(1)).repartition(7), "point_id").collect()
    assert {(r["ID"], r["fold"]) for r in again} == {(r["ID"], r["fold"]) for r in got}


def test_point_grouped_metrics(spark, small):
    rows = jobs.point_grouped_cv(spark, small, SMALL).collect()
    train = jobs._training_with_points(spark, small)
    assert sorted(r["fold"] for r in rows) == [0, 1, 2, 3, 4]
    assert sum(r["n_sites"] for r in rows) == train.count()
    assert sum(r["n_points"] for r in rows) == train.select("point_id").distinct().count()


def test_settings_are_compared_and_the_best_is_saved(spark, small):
    rows = jobs.tune_classifier(spark, small, SMALL, tree_counts=(2, 6), depths=(1, 2)).collect()
    assert {(r["n_trees"], r["max_depth"], r["n_folds"]) for r in rows} == {(2, 1, 3), (2, 2, 3), (6, 1, 3), (6, 2, 3)}
    best = max(rows, key=lambda r: (r["roc_auc"] or 0, -r["n_trees"], -r["max_depth"]))
    assert [r for r in rows if r["chosen"]] == [best]
    # A short fit of its own must give what the first trees of the long fit gave.
    short = jobs.cv_model_metrics(spark, small, model.BoostingParams(n_trees=2, max_depth=2), 3).agg(F.avg("f1")).first()[0]
    assert next(r["f1"] for r in rows if (r["n_trees"], r["max_depth"]) == (2, 2)) == pytest.approx(short)
