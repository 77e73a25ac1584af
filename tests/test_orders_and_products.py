"""Product versions, margins, deliveries and baskets on hand-worked rows."""

import datetime as dt
import itertools
from collections import Counter

import pytest

from helpers import data_dir
from salesmart.plans.orders import products_bought_together, sales_lead_times
from salesmart.plans.products import product_history, product_margin_by_year
from salesmart.plans.silver import build_dim_product
from salesmart.schemas import SALES_FEED_SCHEMA
from salesmart.sources.feeds import read_parquet_feeds

D = dt.date


@pytest.fixture(scope="module")
def catalogue(spark):
    rows = [
        ("1", "AA-BB-K1", "10", "1/5/2020"), ("2", "AA-BB-K1", "12", "3/1/2020"), ("3", "AA-BB-K1", "13", "03/01/2020"),
        ("4", "AA-BB-K1", "15", "6/1/2020"), ("5", "AA-BB-K2", "7", None), ("6", "AA-BB-K2", "9.5", "2/1/2020"),
        ("7", "AA-BB-K2", None, "3/1/2020"), ("8", "XX-YY-K3", "1", "1/1/2020"), ("9", "AA-BB-K4", "3", "soon"),
    ]
    products = spark.createDataFrame([(i, k, "Name", c, "R ", d) for i, k, c, d in rows], "prd_id string, prd_key string, prd_nm string, prd_cost string, prd_line string, prd_start_dt string")
    categories = spark.createDataFrame([("AA_BB", "Cat", "Sub", "No")] * 2 + [("XX_YY", None, "Sub", "No")], "ID string, CAT string, SUBCAT string, MAINTENANCE string")
    return products, categories


def test_versions_follow_each_other(spark, catalogue):
    assert sorted(map(tuple, product_history(*catalogue).collect()), key=repr) == sorted([
        ("K1", 1, 10, D(2020, 1, 5), D(2020, 2, 29), False), ("K1", 3, 13, D(2020, 3, 1), D(2020, 5, 31), False),
        ("K1", 4, 15, D(2020, 6, 1), None, True), ("K2", 5, 7, None, D(2020, 1, 31), False),
        ("K2", 6, None, D(2020, 2, 1), None, True), ("K4", 9, 3, None, None, True),
    ], key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_has_no_gaps_and_ends_in_the_dimension(spark, scale):
    feeds = read_parquet_feeds(spark, data_dir(scale))
    rows = product_history(feeds["crm_products"], feeds["erp_categories"]).collect()
    assert {r.prd_id for r in rows if r.is_current} == {r.prd_id for r in build_dim_product(feeds["crm_products"], feeds["erp_categories"]).collect()}
    by_key = lambda r: (r.prd_key, r.valid_from or D.min)
    for _, versions in itertools.groupby(sorted(rows, key=by_key), key=lambda r: r.prd_key):
        versions = list(versions)
        for one, two in itertools.pairwise(versions):
            assert one.valid_to + dt.timedelta(1) == two.valid_from and not one.is_current
        assert versions[-1].valid_to is None and versions[-1].is_current


def sale(spark, rows):
    """Sales lines from (order, product, order date, quantity, price)."""
    return spark.createDataFrame([(o, k, "1", d, None, None, None, q, p) for o, k, d, q, p in rows], SALES_FEED_SCHEMA)


def test_margins_use_the_cost_in_force(spark, catalogue):
    lines = [
        ("S1", "K1", "20190101", "2", "20"),  # before the first version: cost 10
        ("S2", "K1", "20200229", "1", "20"),  # last day of the first version
        ("S3", "K1", "20200301", "1", "20"), ("S3", "K1", "20200301", "1", "20"), ("S3", "K1", "20200301", "5", "20"),  # sent again: once, cost 13
        ("S4", "K1", "20201231", "-1", "20"),  # cost 15
        ("S5", "K1", "20200701", "2.0", "20"), ("S6", "K1", "20200701", "1", None), ("S7", "K1", "20200230", "1", "20"),
        ("S8", "K2", "20200115", "3", "8"), ("S9", "K2", "20210101", "3", "8"),  # the later version has no whole cost
        (None, "K1", "20200701", "1", "20"), ("S1", "k1", "20200701", "1", "20"), ("S1", "K3", "20200701", "1", "20"),
    ]
    got = product_margin_by_year(sale(spark, lines), product_history(*catalogue))
    assert sorted(map(tuple, got.collect())) == [
        (2019, "K1", 2, 40, 20, 20, 0), (2020, "K1", 1, 20, 8, 12, 2),
        (2020, "K2", 3, 24, 21, 3, 0), (2021, "K2", None, None, None, None, 1),
    ]


def test_deliveries_count_once(spark):
    dates = [
        ("S1", "20200101", "20200108", "20200113"), ("S1", "20200101", "20200108", "20200113"), ("S1", "20200101", "20200120", "20200113"),
        ("S2", "20201231", "0", "20210110"), ("S2", "20201231", None, "20210110"), ("S3", "20200105", "20200101", None),
        ("S4", "0", "20200101", "20200101"), (None, "20200101", "20200108", "20200113"), ("S5", "00000101", None, None), ("S5", "20210101 ", None, None), ("S6", "20210101", None, None),
    ]
    made = spark.createDataFrame([(o, "K", "1", a, b, c, None, None, None) for o, a, b, c in dates], SALES_FEED_SCHEMA)
    early, late = made.where("sls_ord_num < 'S2' or sls_ord_num is null"), made.where("sls_ord_num >= 'S2'")
    assert sorted(map(tuple, sales_lead_times(early, late).collect())) == [(2020, 4, 1, 1, (7 + 19 - 4) / 3, (12 + 12 + 10) / 3), (2021, 1, 1, 0, None, None)]


def test_baskets_match_a_plain_count(spark):
    feed = read_parquet_feeds(spark, data_dir("odd"))["crm_sales"]
    made = sale(spark, [("T1", k, None, None, None) for k in "zZaa"] + [("T2", "z", None, None, None), ("T3", None, None, None, None), (None, "a", None, None, None)])
    sales = feed.select(*SALES_FEED_SCHEMA.names).unionByName(made)
    orders = {}
    for r in sales.collect():
        if r.sls_ord_num is not None and r.sls_prd_key is not None:
            orders.setdefault(r.sls_ord_num, set()).add(r.sls_prd_key)
    single = Counter(k for held in orders.values() for k in held)
    pairs = Counter(p for held in orders.values() for p in itertools.combinations(sorted(held), 2))
    expected = {p: (n, single[p[0]], single[p[1]], pytest.approx(n * len(orders) / (single[p[0]] * single[p[1]]))) for p, n in pairs.items()}
    assert {(r[0], r[1]): tuple(r[2:]) for r in products_bought_together(sales).collect()} == expected and ("Z", "z") in expected
