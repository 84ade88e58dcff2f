"""Screening of optical rows and growing seasons, against hand-made rows and an ordinary least-squares fit."""

import datetime
import math

import numpy as np
import pytest

from cropscope import jobs
from cropscope.operators import seasons
from cropscope.plans.features import site_features
from cropscope.sources import tables

ROW = "ID string, date date, B3 double, B4 double, B8 double, B11 double"
BANDS = ["B3", "B4", "B8", "B11"]


def day(number):
    return datetime.date(2021, 1, 1) + datetime.timedelta(days=number - 1)


def test_quality_of_rows(spark):
    rows = [
        ("clear", None, 500.0, 600.0, 3000.0, 2000.0), ("clear", None, 0.05, 0.06, 0.3, 0.2), ("no_data", None, 0.0, 0.0, 0.0, 0.0),
        ("no_data", None, None, None, None, None), ("unknown", None, None, 600.0, 3000.0, 2000.0),
        ("snow", None, 8000.0, 8000.0, 8000.0, 900.0), ("cloud", None, 5000.0, 5000.0, 5000.0, 4000.0),
    ]
    got = seasons.screen_optical(spark.createDataFrame(rows, ROW), BANDS).collect()
    assert all(r["quality"] == r["ID"] for r in got)
    assert [r["B8"] for r in got if r["rescaled"]] == [3000.0]


def test_season_across_the_turn_of_the_year_and_cloudy_rows(spark):
    # Invented curves: one peaks in summer, one in early January.
    rows = []
    for site, peak in (("summer", 190), ("winter", 5)):
        for d in range(3, 365, 9):
            v = 0.4 + 0.3 * math.cos(2 * math.pi * (d - peak) / 365.25)
            rows.append((site, day(d), 500.0, 1000 * (1 - v), 1000 * (1 + v), 2000.0))
    cloudy = [("summer", day(60), 5000.0, 5000.0, 90000.0, 4000.0), ("cloud", day(60), 5000.0, 5000.0, 5000.0, 4000.0)]
    short = [("short", day(d), 500.0, 500.0, 500.0 + d, 2000.0) for d in range(1, 200, 5)]
    flat = [("flat", day(d), 500.0, 500.0, 1500.0, 2000.0) for d in range(1, 365, 5)]
    screened = seasons.screen_optical(spark.createDataFrame(rows + cloudy + short + flat, ROW), BANDS)
    got = {r["ID"]: r for r in seasons.season_timing(screened).collect()}
    assert got["summer"]["peak_day"] == 190 and got["winter"]["peak_day"] == 5
    assert got["summer"]["NDVI_high"] == pytest.approx(0.7, abs=1e-4) and got["summer"]["NDVI_low"] == pytest.approx(0.1, abs=1e-4)
    assert (got["summer"]["start_day"], got["summer"]["end_day"], got["summer"]["season_days"]) == (99, 281, 183)
    assert got["winter"]["start_day"] > got["winter"]["peak_day"] > 0 and got["winter"]["season_days"] in (182, 183)
    assert [(got[s]["n_used"], got[s]["peak_day"]) for s in ("cloud", "short", "flat")] == [(0, None), (40, None), (73, None)]
    assert seasons.season_timing(screened.where("false")).count() == 0


def test_every_site_equals_an_ordinary_fit(spark, small):
    got = {r["ID"]: r for r in jobs.season_timing(spark, small).collect()}
    rows = jobs.screen_optical(spark, small).toPandas()
    assert got.keys() == set(rows["ID"])
    clear = rows[(rows["quality"] == "clear") & rows["B4"].notna() & rows["B8"].notna()]
    seen = 0
    for site, r in got.items():
        own = clear[clear["ID"] == site]
        dates = own["date"].map(lambda d: d.timetuple())
        v = ((own["B8"] - own["B4"]) / (own["B8"] + own["B4"] + 1e-6)).to_numpy()
        assert r["n_used"] == len(own)
        if len({d.tm_mon for d in dates}) < 8 or v.min() == v.max():
            assert r["peak_day"] is None
            continue
        fit = np.linalg.lstsq(seasons.yearly_waves(np.array([d.tm_yday for d in dates])), v, rcond=None)[0]
        curve = seasons.yearly_waves(np.arange(1, 366)) @ fit
        high = curve >= (curve.max() + curve.min()) / 2
        start = end = int(curve.argmax())
        while high[(start - 1) % 365]:
            start -= 1
        while high[(end + 1) % 365]:
            end += 1
        assert (r["peak_day"], r["start_day"], r["end_day"]) == (curve.argmax() + 1, start % 365 + 1, end % 365 + 1)
        assert r["season_days"] == end - start + 1 and r["NDVI_high"] == pytest.approx(curve.max())
        seen += 1
    assert seen


def test_clear_rows_feed_the_feature_jobs(spark, small):
    rows = jobs.screen_optical(spark, small)
    written = rows.inputFiles()[0].rsplit("/all/", 1)[0] + "/clear"
    clear = tables.optical_raw(spark, written)
    assert clear.count() == rows.where("quality = 'clear'").count()
    assert site_features(clear, tables.radar_raw(spark, small)).where("NDVI_max is not null").count() > 0
