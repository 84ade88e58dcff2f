"""The classifier, its storage and SHAP attribution, on made-up rows with a planted signal."""

import itertools
import math
import threading
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropscope.plans import boosting, explain, label_checks, metrics, model, tuning
from cropscope.plans.boosting import BoostedTrees, fit_trees
from cropscope.plans.features import FEATURES

SMALL = model.BoostingParams(n_trees=12, max_depth=3)


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up feature rows: the label depends on the first and fourth features.
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, len(FEATURES)))
    y = (x[:, 0] + 0.7 * x[:, 3] + 0.3 * rng.normal(size=400) > 0.4).astype(int)
    rows = [(f"ID_{i:06d}", *map(float, x[i]), int(y[i])) for i in range(len(y))]
    return spark.createDataFrame(rows, ["ID", *FEATURES, "label"])


@pytest.fixture(scope="module")
def fitted(spark, planted):
    weighted = model.with_class_weight(planted, model.class_balance(planted))
    return model.fit_or_load(spark, weighted, SMALL, "test-final")


def test_held_out_auc_learns_signal(spark, planted):
    oof = model.out_of_fold(spark, model.prepared_training(planted), SMALL)
    assert oof.count() == planted.count()
    per_fold = metrics.classification_metrics(oof.withColumnRenamed("probability", "score"), ["fold"]).collect()
    assert len(per_fold) == 5
    assert min(r["roc_auc"] for r in per_fold) > 0.75


def test_saved_model_scores_the_same(spark, planted, fitted):
    m, path = fitted
    again = BoostedTrees.load(spark, path, FEATURES)
    a = {r["ID"]: r["probability"] for r in model.score(m, planted).collect()}
    b = {r["ID"]: r["probability"] for r in model.score(again, planted).collect()}
    assert a == b
    assert model.fit_or_load(spark, model.with_class_weight(planted, model.class_balance(planted)), SMALL, "test-final")[1] == path


def test_rows_with_gaps_are_scored(spark, planted, fitted):
    m, _ = fitted
    gappy = planted.limit(20).withColumn(FEATURES[0], F.lit(None).cast("double"))
    out = model.score(m, gappy).collect()
    assert len(out) == 20 and all(0.0 <= r["probability"] <= 1.0 for r in out)
    assert all(r["prediction"] == int(r["probability"] > 0.5) for r in out)


def test_shap_adds_up_to_margin(spark, planted, fitted):
    m, path = fitted
    shap = explain.shap_values(spark, planted, path).groupBy("ID").agg(F.sum("shap").alias("s"))
    probs = model.score(m, planted).join(shap, "ID").collect()
    base = explain.base_value(spark, path)
    for r in probs:
        p = min(max(r["probability"], 1e-15), 1 - 1e-15)
        assert r["s"] + base == pytest.approx(math.log(p / (1 - p)), abs=1e-6)


def test_shap_matches_subset_enumeration(spark, planted):
    weighted = model.with_class_weight(planted, model.class_balance(planted))
    tiny = model.BoostingParams(n_trees=3, max_depth=3)
    _, path = model.fit_or_load(spark, weighted, tiny, "test-tiny")
    leaves = explain.leaf_table(spark, path, len(FEATURES))
    row = planted.where(F.col("ID") == "ID_000007").first()
    x = np.array([row[f] for f in FEATURES])
    phi = explain.shap_matrix(x[None, :], leaves, len(FEATURES))[0]
    used = sorted({int(f) for f in leaves["feat"].reshape(-1) if f < len(FEATURES)})

    def value(subset):
        total = 0.0
        for li in range(len(leaves["value"])):
            prod = 1.0
            for s in range(leaves["feat"].shape[1]):
                f = leaves["feat"][li, s]
                if f == len(FEATURES):
                    continue
                if f in subset:
                    prod *= float(leaves["lo"][li, s] < x[f] <= leaves["hi"][li, s])
                else:
                    prod *= leaves["z"][li, s]
            total += leaves["value"][li] * prod
        return total

    d = len(used)
    for i in used:
        others = [u for u in used if u != i]
        want = sum(
            math.factorial(len(s)) * math.factorial(d - len(s) - 1) / math.factorial(d) * (value(set(s) | {i}) - value(set(s)))
            for r in range(d) for s in itertools.combinations(others, r)
        )
        assert phi[i] == pytest.approx(want, abs=1e-10)
    unused = [i for i in range(len(FEATURES)) if i not in used]
    assert all(phi[i] == 0.0 for i in unused)


def test_shap_importance_ranks(spark):
    df = spark.createDataFrame([("a", "f1", 1.0), ("a", "f2", -3.0), ("b", "f1", -1.0), ("b", "f2", 1.0)],
                               "ID string, feature string, shap double")
    got = [(r["feature"], r["rank"]) for r in explain.shap_importance(df).orderBy("rank").collect()]
    assert got == [("f2", 1), ("f1", 2)]


def test_tasks_grow_the_same_trees_together(spark, planted):
    # Gaps follow the label, so the way they are sent matters.
    rows = planted.withColumn(FEATURES[5], F.when(F.col("label") == 0, F.col(FEATURES[5]))).withColumn("weight", F.lit(1.0)).persist()
    one, three = (fit_trees(rows, FEATURES, "label", "weight", 6, 3, 0.3, tasks=n) for n in (1, 3))
    x = np.array([[np.nan if v is None else v for v in r] for r in rows.select(*FEATURES).collect()], float)
    assert (one.feature == three.feature).all() and np.allclose(one.margin(x), three.margin(x))
    y = np.array([r["label"] for r in rows.select("label").collect()])
    assert (one.margin(x)[y == 1].min() > one.margin(x)[y == 0].max()) and one.feature[0, 0] == 5


def test_first_tree_has_the_best_split_and_newton_leaves(spark):
    rows = [(float(v), float(v > 6), 2.0 if v > 6 else 1.0) for v in range(10)]
    trees = fit_trees(spark.createDataFrame(rows, "a double, y double, w double"), ["a"], "y", "w", 1, 1, 0.1)
    left, right = 7 * 0.5, -3 * 2 * 0.5
    assert trees.threshold[0, 0] == 6
    assert trees.value[0, 1:] == pytest.approx([-0.1 * left / (7 * 0.25 + 1), -0.1 * right / (6 * 0.25 + 1)])
    assert trees.margin(np.array([[0.0], [6.0], [6.5], [np.nan]])) == pytest.approx(trees.value[0, [1, 1, 2, 1]])


def test_a_save_that_was_stopped_is_repeated(spark, planted, fitted):
    weighted = model.with_class_weight(planted, model.class_balance(planted))
    key, _ = model.fingerprint(weighted, SMALL, "test-stopped")
    path = model.work_path(spark, "models", f"test-stopped-{key}")
    spark.range(3).write.parquet(f"{path}/_temporary/0")
    again, found = model.fit_or_load(spark, weighted, SMALL, "test-stopped")
    assert found == path and (again.feature == fitted[0].feature).all()


def _grown(bins, halved_rows, monkeypatch, n_trees=4):
    monkeypatch.setattr(boosting, "HALVED_ROWS", halved_rows)
    n = bins.shape[1]
    y = (bins[0].astype(int) + bins[1] > 250).astype(float)
    margin = np.zeros(n)
    boosting._grow(bins, y, np.ones(n), margin, [np.arange(254.0)] * len(bins), n_trees, 5, 0.3, lambda part: part)
    return margin


def test_histograms_by_subtraction_give_the_same_trees(monkeypatch):
    bins = np.random.default_rng(3).integers(0, 256, (6, 20_000)).astype(np.uint8)
    assert np.allclose(_grown(bins, 0, monkeypatch), _grown(bins, 10**9, monkeypatch), rtol=0, atol=1e-6)


def test_a_fit_needs_little_memory_per_row(monkeypatch):
    bins = np.random.default_rng(4).integers(0, 255, (41, 100_000)).astype(np.uint8)
    tracemalloc.start()
    try:
        _grown(bins, 10**9, monkeypatch, n_trees=1)
        assert tracemalloc.get_traced_memory()[1] < 250 * bins.shape[1]
    finally:
        tracemalloc.stop()


def test_large_tables_are_fitted_by_all_cores(spark, planted, monkeypatch):
    weighted = model.with_class_weight(planted, model.class_balance(planted)).persist()
    alone = model.fit(weighted, SMALL)
    asked = []
    monkeypatch.setattr(model, "fit_trees", lambda *a: asked.append(a[-1]) or fit_trees(*a))
    monkeypatch.setattr(model, "SPREAD_ROWS", 100)
    monkeypatch.setattr(boosting, "CHAINED_TREES", 5)
    for halved_rows in (10**9, 0):
        monkeypatch.setattr(boosting, "HALVED_ROWS", halved_rows)
        spread = model.fit(weighted, SMALL)
        x = np.array([list(r) for r in planted.select(*FEATURES).collect()])
        assert len(spread.feature) == SMALL.n_trees and np.allclose(alone.margin(x), spread.margin(x))
    assert asked == [spark.sparkContext.defaultParallelism] * 2


def test_a_leaf_is_attributed_once_per_combination(spark, planted, fitted, monkeypatch):
    leaves = explain.leaf_table(spark, fitted[1], len(FEATURES))
    x = np.array([planted.select(*FEATURES).first()] * 300, float)
    x[150:, :] = np.nan
    sizes, shares = [], explain._leaf_shares
    monkeypatch.setattr(explain, "_leaf_shares", lambda o, z, value: sizes.append(len(o)) or shares(o, z, value))
    phi = explain.shap_matrix(x, leaves, len(FEATURES))
    assert sum(sizes) <= 2 * len(leaves["value"])
    assert phi.sum(axis=1) + leaves["base"] == pytest.approx(fitted[0].margin(x))


def test_a_table_that_fits_in_one_task_is_not_spread(spark, planted, monkeypatch):
    asked = []
    monkeypatch.setattr(model, "fit_trees", lambda *a: asked.append(a[-1]))
    for n_rows, at_once in ((300_000, 1), (1_400_000, 1), (1_400_000, 2), (3_400_000, 4)):
        model.fit(planted, SMALL, n_rows=n_rows, at_once=at_once)
    cores = spark.sparkContext.defaultParallelism
    assert asked == [1, cores, max(cores // 2, 2), max(cores // 4, 4)]


def test_folds_share_the_cores(spark, planted, monkeypatch):
    asked = []
    monkeypatch.setattr(model, "fit_trees", lambda *a: asked.append(a[-1]) or fit_trees(*a))
    monkeypatch.setattr(model, "SPREAD_ROWS", 100)
    model.out_of_fold(spark, model.prepared_training(planted, 4), model.BoostingParams(n_trees=2, max_depth=2), 4)
    assert asked == [max(spark.sparkContext.defaultParallelism // 4, 1)] * 4


def _together(n, monkeypatch):
    """Let fits go on only when ``n`` of them have begun."""
    begun, fit = threading.Barrier(n, timeout=60), model.fit
    monkeypatch.setattr(model, "fit", lambda *a: begun.wait() >= 0 and fit(*a))


def test_all_settings_are_fitted_together(spark, planted, monkeypatch):
    _together(4, monkeypatch)
    found = tuning.compare_settings(spark, planted, (1, 2), (1, 2), 2, model.BoostingParams(seed=5))
    assert len(found) == 4 and all(r[2] > 0.5 for r in found)


def test_all_regions_are_fitted_together(spark, planted, monkeypatch):
    _together(3, monkeypatch)
    rows = planted.withColumn("region_id", F.substring("ID", -2, 2).cast("int") % 3)
    found = label_checks.region_transfer(spark, rows, model.BoostingParams(n_trees=3, max_depth=2)).collect()
    assert len(found) == 3 and all(r["roc_auc"] > 0.5 for r in found)


def test_python_returns_one_row_of_shap_values_per_site(spark, planted, fitted):
    shap = explain.shap_values(spark, planted, fitted[1])
    assert shap.dtypes == [("ID", "string"), ("feature", "string"), ("shap", "double")]
    assert shap.count() == planted.count() * len(FEATURES)
    assert "Generate inline" in shap._jdf.queryExecution().optimizedPlan().toString()
