"""What whole jobs write and read back: answer notes, quarantined rows, and results per input folder."""

import shutil

from pyspark.sql import functions as F

from cropscope import jobs
from cropscope.plans import submission
from cropscope.sources import tables


def test_answer_notes_come_back_unchanged(spark, tmp_path):
    # Made-up notes that are hard on a CSV file.
    notes = ['say "hi" now', 'say "hi", ok', "back\\slash", "two\nlines", "NA", "nan", "", None, " padded ", '"', "a,b"]
    answer = spark.createDataFrame([(f"ID_{i:02d}", i % 2, n) for i, n in enumerate(notes)], "ID string, Cropland int, note string")
    out = str(tmp_path / "answer")
    submission.write_answer(answer, out)
    back = tables.read_csv_by_name(spark, out, dict(answer.dtypes), multiline=True, missing=())
    assert {r["ID"]: r["note"] for r in back.collect()} == {f"ID_{i:02d}": n for i, n in enumerate(notes)}


def test_good_and_quarantined_rows_are_the_whole_input(spark, odd):
    for name, ingest in (("optical", jobs.ingest_optical), ("radar", jobs.ingest_radar)):
        good = ingest(spark, odd).count()
        aside = spark.read.parquet(jobs._output(spark, odd, "tables", f"{name}_quarantine")).count()
        assert aside > 0 or name == "radar"  # the radar table always has a site and a date
        assert good + aside == spark.read.parquet(f"{odd}/{name}_obs.parquet").count()


def test_results_of_two_folders_can_both_be_read(spark, small, tmp_path):
    shutil.copytree(small, tmp_path / "copy")
    first = jobs.ingest_radar(spark, small)
    n = first.count()
    assert jobs.ingest_radar(spark, str(tmp_path / "copy")).count() == n
    assert first.count() == n
    assert jobs.ingest_radar(spark, small).count() == n


def test_region_without_sites_keeps_its_row(spark):
    regions = spark.createDataFrame([(1,), (2,)], "region_id int")
    sites = spark.createDataFrame([(1, 1), (1, 0), (1, 0)], "region_id int, Cropland int")
    got = {r["region_id"]: tuple(r)[1:] for r in jobs.share_by_region(sites, regions).collect()}
    assert got == {1: (3, 1, 1 / 3), 2: (0, 0, None)}


def test_repeated_rows_are_found_by_hash_and_value(spark):
    from cropscope.operators import quality

    rows = [("a", "d", "s", None), ("a", "d", "s", None), ("b", "d", None, float("nan")), ("b", "d", None, float("nan")), ("c", "d", "s", 1.0)]
    df = spark.createDataFrame(rows, "ID string, date string, scene string, v double").withColumn("ingested_at", F.lit("2021-01-01").cast("timestamp"))
    assert {(r["ID"], r["copies"]) for r in quality.repeated_rows(df).collect()} == {("a", 2), ("b", 2)}


def test_training_reports_of_two_folders_can_both_be_read(spark, small, tmp_path):
    from cropscope.plans.model import BoostingParams

    shutil.copytree(small, tmp_path / "copy")
    params = BoostingParams(n_trees=3, max_depth=2)
    first = jobs.train_and_evaluate(spark, small, params, k=2)
    rows = sorted(first.collect())
    assert sorted(jobs.train_and_evaluate(spark, str(tmp_path / "copy"), params, k=2).collect()) == rows
    assert sorted(first.collect()) == rows


def test_line_breaks_inside_csv_fields_keep_rows_whole(spark, tmp_path):
    from cropscope import file_jobs

    # A made-up export whose notes hold line breaks, quotes and commas.
    header = "note,ID,date,translated_lat,translated_lon,VH,VV,last\n"
    lines = [f'"two\nlines, ""{i}""",ID_{i},2021-01-0{i},1.5,2.5,-{i}.0,-3.0,"x\n"\n' for i in range(1, 4)]
    (tmp_path / "radar.csv").write_text(header + "".join(lines))
    rows = file_jobs._rows(spark, str(tmp_path / "radar.csv"), file_jobs.RADAR_COLUMNS).collect()
    assert [(r["ID"], r["date"], r["VH"]) for r in rows] == [(f"ID_{i}", f"2021-01-0{i}", -float(i)) for i in range(1, 4)]


def test_sites_are_featured_once_to_train_and_score(spark, small, monkeypatch):
    from cropscope.plans import datasets
    from cropscope.plans.model import BoostingParams

    built, build = [], jobs.site_features
    for module in (jobs, datasets):
        monkeypatch.setattr(module, "site_features", lambda *a, **k: built.append(1) or build(*a, **k))
    params = BoostingParams(n_trees=2, max_depth=2)
    scored = jobs.scoring_probabilities(spark, small, params)
    assert len(built) == 1
    mapped = jobs.cropland_map(spark, small, params)
    assert len(built) == 2
    assert {r["ID"] for r in scored.collect()} == {r["ID"] for r in jobs.scoring_features(spark, small).select("ID").collect()}
    assert mapped.count() == jobs.site_features_job(spark, small).count()


def test_held_out_rows_are_scored_once_for_all_metrics(spark, small):
    from cropscope.plans.model import BoostingParams

    found = jobs.cv_model_metrics(spark, small, BoostingParams(n_trees=2, max_depth=2), k=2)
    assert "score(" not in found._jdf.queryExecution().optimizedPlan().toString()
