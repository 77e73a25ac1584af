"""The six gold reports on hand-worked facts, and row by row over whole feeds."""

import datetime as dt

import pytest

from helpers import assert_same_rows, data_dir, plain_report
from salesmart import jobs
from salesmart.plans import gold
from salesmart.plans.silver import Star, build_dim_date

BORN = dt.date(1980, 1, 1)


@pytest.fixture(scope="module")
def star(spark):
    customers = [(1, "Ana Li", BORN, 17, "China"), (2, "Bo Ek", BORN, 50, "Peru"), (3, "Cy Oz", None, None, "Peru"), (4, "Di Um", BORN, 30, "Peru")]
    facts = [
        ("S1", 10, 1, 5, 2, 20200105), ("S2", 10, 1, 5, None, 20200106), ("S3", 11, 2, 10, 1, 20200107),
        ("S4", 11, 2, None, 1, 20210107), ("S5", 12, 3, None, 3, 20210301), ("S6", 10, 2, 5, 7, None),
    ]
    return Star(
        spark.createDataFrame(customers, "cst_id int, full_name string, cst_birthday date, age int, country string"),
        spark.createDataFrame([(10, "K-10"), (11, "K-11"), (12, "K-12")], "prd_id int, prd_key string"),
        build_dim_date(spark),
        spark.createDataFrame(facts, "sls_ord_id string, prd_id int, cst_id int, sls_price int, sls_quantity int, sls_date_id int"),
    )


WORKED = {
    "sales_by_region": [(2020, "China", 10, 2), (2020, "Peru", 10, 1), (2021, "Peru", None, 4)],
    "revenue_by_month_year": [(1, 2020, 10, 10), (1, 2020, 11, 10), (1, 2021, 11, None), (3, 2021, 12, None)],
    "monthly_active_customers": [(1, 2020, 2), (1, 2021, 1), (3, 2021, 1)],
    "customer_segmentation_age": [("Under 18", 2020, "China", 1, 10), ("41-50", 2020, "Peru", 1, 10), ("41-50", 2021, "Peru", 1, None), ("Over 51", 2021, "Peru", 1, None)],
    # the undated order counts here alone; a total of nothing ranks first
    "potential_customer": [(1, "Ana Li", BORN, 17, "China", 10, 3), (2, "Bo Ek", BORN, 50, "Peru", 15, 2), (3, "Cy Oz", None, None, "Peru", None, 1)],
    "product_sales_ranking": [(2020, 10, "K-10", 2, 1, 10, 1), (2020, 11, "K-11", 1, 2, 10, 1), (2021, 11, "K-11", 1, 2, None, 1), (2021, 12, "K-12", 3, 1, None, 1)],
}


@pytest.mark.parametrize("name", WORKED)
def test_hand_worked_facts(star, name):
    assert_same_rows(gold.GOLD_REPORTS[name](star).collect(), WORKED[name], name)
    assert_same_rows(plain_report(star, name), WORKED[name], name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_feeds(spark, scale):
    whole = jobs.star_from_feeds(spark, data_dir(scale)).checkpointed()
    for name, report in gold.GOLD_REPORTS.items():
        assert_same_rows(report(whole).collect(), plain_report(whole, name), name)
