"""Literal cases for the cleaning rules, on small rows the tests build."""

import datetime as dt

from pyspark.sql import functions as F

from salesmart.functions.cleaning import age_band, age_in_years, category_id, drop_hyphen_after_capitals, parse_mdy, short_product_key, strip_leading, to_int
from salesmart.functions.product_names import split_name


def test_product_names(spark):
    cases = [
        ("Steel Rack - Teal- 62", "Steel Rack ", "Teal", "62"),
        ("Aero-100 Visor- Teal", "Aero-100 Visor", "Teal", None),
        ("Wool Hat- M", "Wool Hat", None, "M"),
        ("Half-Zip Top- XL", "Half-Zip Top", None, "XL"),
        ("City-150 Teal- 62", "City-150 Teal", None, "62"),
        ("Steel Rack-W - Amber- 38", "Steel Rack-W ", "Amber", "38"),
        ("Saddle-Bags- Large", "Saddle-Bags", "Large", None),
        ("Lamp - Solar-Powered", "Lamp - Solar", "Powered", None),
        ("Rain Over-Shoes- S", "Rain Over", "Shoes", "S"),
        ("Flask - 12 oz.", "Flask - 12 oz.", None, None),
        ("Roof Bar - 2-Ski", "Roof Bar - 2", "Ski", None),
        ("Bell", "Bell", None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "prd_nm string")
    parts = split_name(F.col("prd_nm"))
    got = df.select("prd_nm", parts["prd_name"], parts["color"], parts["size"]).collect()
    assert sorted(tuple(r) for r in got) == sorted(cases)


def test_dates_numbers_and_keys(spark):
    df = spark.createDataFrame(
        [("7/9/2021", "42"), ("07/09/2021", "2.0"), ("2/30/2021", "n/a"), ("2021-07-09", "99999999999"),
         ("7/9/21", "007"), (None, None)],
        "d string, n string",
    )
    got = df.select(parse_mdy(F.col("d")), to_int(F.col("n"))).collect()
    day = dt.date(2021, 7, 9)
    assert [tuple(r) for r in got] == [(day, 42), (day, None), (None, None), (None, None), (None, 7), (None, None)]
    keys = spark.createDataFrame([("NASAW00000007", "AW-000-7", "AB-CD-X1"), ("AWNAS7", "aw-7", "AB")], "a string, b string, c string")
    got = keys.select(
        strip_leading(F.col("a"), "NAS"), drop_hyphen_after_capitals(F.col("b")), category_id(F.col("c")),
        short_product_key(F.col("c"), category_id(F.col("c"))),
    ).collect()
    assert [tuple(r) for r in got] == [("AW00000007", "AW000-7", "AB-CD", "X1"), ("AWNAS7", "aw-7", "", "AB")]


def test_age_and_bands(spark):
    df = spark.createDataFrame([(dt.date(2007, 1, 5),), (dt.date(2025, 1, 2),)], "b date")
    ages = [r[0] for r in df.select(age_in_years(F.col("b"), dt.date(2025, 1, 1))).collect()]
    assert ages == [18, -1]
    bands = spark.createDataFrame([(-1,), (17,), (18,), (25,), (26,), (40,), (41,), (50,), (51,), (None,)], "a int")
    got = [r[0] for r in bands.select(age_band(F.col("a"))).collect()]
    assert got == ["Under 18", "Under 18", "18-25", "18-25", "26-40", "26-40", "41-50", "41-50", "Over 51", "Over 51"]


def test_missing_feed_column_stops_the_job(spark, feeds_dir, tmp_path):
    import pytest

    from salesmart import jobs
    from salesmart.schemas import FEEDS

    for name in FEEDS:
        feed = spark.read.parquet(f"{feeds_dir}/{name}.parquet")
        feed.drop("sls_quantity").limit(5).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ValueError, match="sls_quantity"):
        jobs.sales_by_region(spark, str(tmp_path))
