"""The monthly series of both sensors on rows with results worked out by hand."""

from cropscope.operators.series import monthly_series


def test_months_take_the_greenest_row_and_keep_gaps(spark):
    optical = spark.createDataFrame([
        ("S", "2021-01-05", 3000.0, 3000.0), ("S", "2021-01-20", 1000.0, 3000.0), ("S", "2021-01-25", 1000.0, None),
        ("S", "2021-03-02", 2000.0, 2000.0), ("S", "2021-13-01", 1.0, 9.0), (None, "2021-04-01", 1.0, 9.0), ("bad", None, 1.0, 9.0),
    ], "ID string, date string, B4 double, B8 double")
    radar = spark.createDataFrame([("S", "2021-02-01", -10.0, -5.0), ("S", "2021-02-28", -14.0, None)], "ID string, date string, VH double, VV double")
    rows = monthly_series(optical, radar, ["B4", "B8"]).collect()
    got = {(r["ID"], r["month"].month): (r["n_optical"], r["B4"], r["NDVI"] and round(r["NDVI"], 6), r["n_radar"], r["VH"], r["VV"]) for r in rows}
    nothing = (0, None, None, 0, None, None)
    assert got == {
        ("S", 1): (3, 1000.0, 0.5, 0, None, None), ("S", 2): (0, None, None, 2, -12.0, -5.0), ("S", 3): (1, 2000.0, 0.0, 0, None, None),
        ("S", 4): nothing, **{("bad", m): nothing for m in (1, 2, 3, 4)},
    }
