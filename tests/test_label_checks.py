"""Label reach, suspect points, transfer between regions, and whole jobs with a small model."""

import pytest
from pyspark.sql import functions as F

from cropscope import file_jobs, jobs
from cropscope.plans import label_checks, stages
from cropscope.plans.model import BoostingParams
from cropscope.sources import tables

TINY = BoostingParams(n_trees=2, max_depth=2, max_bins=32)


def test_distance_profile_of_few_sites(spark):
    regions = spark.createDataFrame([(1,), (2,)], "region_id int")
    labels = spark.createDataFrame([(1, d) for d in (8.0, 1.0, 4.0, 2.0)], "region_id int, distance double")
    got = {r["region_id"]: r for r in label_checks.distance_profile(labels, regions, 2.0).collect()}
    assert (got[1]["n_sites"], got[1]["n_within"], got[1]["distance_p25"], got[1]["distance_p50"]) == (4, 2, 1.75, 3.0)
    assert (got[2]["n_sites"], got[2]["n_within"], got[2]["distance_p25"], got[2]["distance_max"]) == (0, 0, None, None)


def test_points_are_ranked_by_agreement_then_number(spark):
    held_out = spark.createDataFrame([("a", 1, 0.125), ("b", 1, 0.375), ("c", 0, 0.75), ("d", 0, 0.0)], "ID string, label int, probability double")
    sites = spark.createDataFrame([("a", 9, 0.5), ("b", 9, 0.1), ("c", 3, 0.2), ("d", 4, 0.3)], "ID string, point_id bigint, label_distance double")
    got = {r["rank"]: (r["point_id"], r["Cropland"], r["n_sites"], r["min_distance"]) for r in label_checks.suspect_points(held_out, sites).collect()}
    assert got == {1: (3, 0, 1, 0.2), 2: (9, 1, 2, 0.1), 3: (4, 0, 1, 0.3)}


def test_regions_are_scored_by_models_of_the_others(spark, small):
    n = jobs.training_features(spark, small).count()
    rows = jobs.region_transfer_metrics(spark, small, TINY).collect()
    assert rows and all(r["n_train"] + r["n_test"] == n for r in rows) and sum(r["n_test"] for r in rows) == n
    points = jobs.suspect_survey_points(spark, small, TINY).collect()
    assert sum(r["n_sites"] for r in points) == n and sorted(r["rank"] for r in points) == list(range(1, len(points) + 1))


def test_all_candidate_features_are_ranked(spark, small):
    rows = jobs.feature_selection(spark, small, TINY).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, 105)) and sum(r["in_model"] for r in rows) == 41


def test_whole_training_job(spark, small):
    rows = {r["metric"]: r for r in jobs.train_and_evaluate(spark, small, TINY, k=3).collect()}
    assert set(rows) == {"accuracy", "f1", "recall", "precision", "roc_auc"} and rows["accuracy"]["n_folds"] == 3


def test_stopped_run_resumes_at_the_last_finished_stage(spark, small, monkeypatch):
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    redone = []
    with monkeypatch.context() as m:
        m.setattr(jobs.submission, "align_to_template", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.end_to_end_predictions(spark, small, TINY)
    mark = stages.Run.mark
    monkeypatch.setattr(stages.Run, "mark", lambda self, name: (redone.append(name), mark(self, name)))
    got = {r["ID"]: r["Cropland"] for r in jobs.end_to_end_predictions(spark, small, TINY).collect()}
    assert redone == ["answer", "answer_csv"]
    assert got == {r["ID"]: r["Cropland"] for r in jobs.predict_cropland(spark, small, TINY).collect()}


def test_answer_from_csv_files_keeps_the_template_text(spark, small, tmp_path):
    scoring = jobs.scoring_features(spark, small)
    tables.write_table(jobs.training_features(spark, small), str(tmp_path / "training"), fmt="csv")
    tables.write_table(scoring, str(tmp_path / "scoring"), fmt="csv")
    ids = [r["ID"] for r in scoring.select("ID").orderBy("ID").limit(6).collect()]
    # Made-up notes that are hard on a CSV file.
    notes = dict(zip(ids, ['say "hi", ok', "back\\slash", "two\nlines", "NA", "", " padded\t"]))
    template = spark.createDataFrame(list(notes.items()), "ID string, note string")
    tables.write_table(template.coalesce(1), str(tmp_path / "template"), fmt="csv")
    got = file_jobs.answer_from_files(spark, *(str(tmp_path / p) for p in ("training", "scoring", "template", "out")), TINY)
    assert got.columns == ["ID", "note", "Cropland"] and got.count() == scoring.count()
    assert {r["ID"]: r["note"] for r in got.where(F.col("ID").isin(ids)).collect()} == notes
