"""Order lines, customer scores, backlog and sales cube against plain counts over all rows."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from salesmart import jobs
from salesmart.plans.gold import sales_cube
from salesmart.plans.orders import customer_rfm_scores, deliveries, order_backlog_by_day, order_lines
from salesmart.plans.products import product_history
from salesmart.plans.silver import build_dim_date
from salesmart.schemas import SALES_FEED_SCHEMA
from salesmart.sources.feeds import read_parquet_feeds

D = dt.date


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def parts(spark, request):
    folder = data_dir(request.param)
    star = jobs.star_from_feeds(spark, folder).checkpointed()
    feeds = read_parquet_feeds(spark, folder)
    history = product_history(feeds["crm_products"], feeds["erp_categories"]).checkpoint()
    return star, feeds["crm_sales"], history, order_lines(feeds["crm_sales"], star.dim_customer, history).checkpoint(), folder


def test_lines_carry_the_version_in_force(spark):
    # made-up lines: order, customer, product, order date, quantity, price
    rows = [
        ("S1", "7", "K1", "20190101", "2", "20"), ("S1", "7", "K1", "20190101", None, "20"), ("S1", "7", "K1", "20190101", "1", "20"),
        ("S1", "7", "K1", "20200301", "1", "2.0"), ("S2", "7", "K1", None, "-3", "5"), ("S3", "7", "K1", "20200229", "2000000000", "2000000000"),
        ("S4", "07", "K1", "20200229", "1", "1"), ("S5", "8", "K1", "20200229", "1", "1"), ("S6", "7", "k1", "20200229", "1", "1"), (None, "7", "K1", "20200229", "1", "1"),
    ]
    sales = spark.createDataFrame([(o, k, c, d, "20200401", "0", None, q, p) for o, c, k, d, q, p in rows], SALES_FEED_SCHEMA)
    history = spark.createDataFrame([("K1", 1, D(2020, 1, 1)), ("K1", 2, D(2020, 3, 1)), ("K1", 3, D(2021, 1, 1))], "prd_key string, prd_id int, valid_from date")
    got = order_lines(sales, spark.createDataFrame([(7,)], "cst_id int"), history)
    shipped = D(2020, 4, 1)
    assert sorted(map(tuple, got.collect()), key=repr) == [
        ("S1", 7, "K1", 1, 1, 20, 20, D(2019, 1, 1), shipped, None), ("S1", 7, "K1", 2, 1, None, None, D(2020, 3, 1), shipped, None),
        ("S2", 7, "K1", 3, -3, 5, -15, None, shipped, None), ("S3", 7, "K1", 1, 2_000_000_000, 2_000_000_000, 4 * 10**18, D(2020, 2, 29), shipped, None),
    ]


def test_lines_have_the_orders_of_the_fact(parts):
    star, _, _, lines, _ = parts
    orders = {r[0] for r in lines.select("sls_ord_id").distinct().collect()}
    assert orders == {r[0] for r in star.fact_sales.select("sls_ord_id").collect()} and orders
    assert lines.where("prd_id is null or cst_id is null").isEmpty()


def test_customer_scores_match_a_plain_count(parts):
    held = defaultdict(list)
    for r in parts[3].collect():
        held[r.cst_id].append(r)
    plain = {}
    for customer, lines in held.items():
        dates, amounts = [r.order_dt for r in lines if r.order_dt], [r.amount for r in lines if r.amount is not None]
        plain[customer] = (max(dates, default=None), len({r.sls_ord_id for r in lines}), sum(amounts) if amounts else None)
    low = (D.min, 0, -(2**63))
    filled = {c: tuple(low[i] if v is None else v for i, v in enumerate(values)) for c, values in plain.items()}
    score = lambda i, v: -(-5 * sum(other[i] <= v for other in filled.values()) // len(filled))
    assert {r[0]: tuple(r[1:]) for r in customer_rfm_scores(parts[3]).collect()} == {c: (*plain[c], *(score(i, filled[c][i]) for i in range(3))) for c in plain}


def test_backlog_matches_a_look_at_every_day(spark, parts):
    sales = parts[1].select(*SALES_FEED_SCHEMA.names)
    # made-up dates at the ends of the calendar, never shipped, shipped before the order, and due before it
    dates = [("20100101", None, "20161231"), ("20161230", "20170102", "20161231"), ("20241231", "0", "20250101"), ("20250101", None, None), ("20200101", "20190101", "20190101"), ("20200101", "20200105", "20191201")]
    made = spark.createDataFrame([(f"M{i}", "K", "1", *d, None, None, None) for i, d in enumerate(dates)], SALES_FEED_SCHEMA)
    rows = [tuple(r)[1:] for r in deliveries(sales, made).collect()]
    got = {r.full_date: tuple(r[1:]) for r in order_backlog_by_day(sales, made, build_dim_date(spark)).collect()}
    assert len(got) == 2922
    for day in [*(D(2017, 1, 1) + dt.timedelta(d) for d in (0, 1, 2, *range(3, 2922, 41))), D(2020, 1, 4), D(2020, 1, 5), D(2024, 12, 31)]:
        still = [(o, due) for o, shipped, due in rows if o <= day and (shipped is None or shipped > day)]
        mean = sum((day - o).days for o, _ in still) / len(still) if still else None
        assert got[day] == (len(still), sum(due is not None and due < day for _, due in still), pytest.approx(mean) if still else None)


def test_cube_matches_a_plain_sum_of_every_level(parts):
    star = parts[0]
    rows = (
        star.fact_sales.join(star.dim_customer, "cst_id").join(star.dim_product, "prd_id").join(star.dim_date, F.col("sls_date_id") == F.col("date_key"))
        .select("year", "month", "country", "cat_name", "subcat_name", "cst_id", "sls_price", "sls_quantity").collect()
    )
    held = defaultdict(list)
    for r in rows:
        for time in ((None, None), (r.year, None), (r.year, r.month)):
            for country in (None, r.country):
                for category in ((None, None), (r.cat_name, None), (r.cat_name, r.subcat_name)):
                    held[(*time, country, *category)].append(r)
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    expected = {k: (len(v), len({r.cst_id for r in v}), total([r.sls_price for r in v]), total([r.sls_quantity for r in v])) for k, v in held.items()}
    got = sales_cube(star).collect()
    assert {tuple(r[:5]): tuple(r[5:]) for r in got} == expected and len(got) == len(expected)


def test_stored_tables_are_returned(spark, small_dir):
    assert jobs.build_fact_order_lines(spark, small_dir).count() > 0
    assert jobs.sales_cube(spark, small_dir).where("year is null and country is null and cat_name is null").count() == 1
