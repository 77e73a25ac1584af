"""Estimated reports checked against exact answers computed by brute force."""

import math
from collections import defaultdict

from helpers import duckdb_rows, plain_report
from salesmart.plans.duckdb_sql import duckdb_query
from salesmart import jobs


def _within(estimate, exact, rel):
    return abs(estimate - exact) <= max(1, rel * exact)


def test_monthly_active_estimate(spark, feeds_dir):
    exact = {(m, y): n for m, y, n in plain_report(jobs.star_from_feeds(spark, feeds_dir), "monthly_active_customers")}
    est = {(r[0], r[1]): r[2] for r in jobs.approx_monthly_active_customers(spark, feeds_dir).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k], 0.05) for k in exact)


def test_segmentation_estimate(spark, feeds_dir):
    exact = {r[:3]: r[3:] for r in plain_report(jobs.star_from_feeds(spark, feeds_dir), "customer_segmentation_age")}
    est = {tuple(r[:3]): tuple(r[3:]) for r in jobs.approx_customer_segmentation_age(spark, feeds_dir).collect()}
    assert set(est) == set(exact)
    for k, (count, revenue) in exact.items():
        assert est[k][1] == revenue
        assert _within(est[k][0], count, 0.05)


def test_feed_distinct_estimate(spark, feeds_dir):
    exact = {(r[0], r[1]): r for r in duckdb_rows(feeds_dir, duckdb_query("feed_profile"))}
    est = jobs.approx_feed_distinct_counts(spark, feeds_dir).collect()
    assert {(r[0], r[1]) for r in est} == set(exact)
    for feed, col, rows, nulls, distinct in est:
        e = exact[(feed, col)]
        assert (rows, nulls) == (e[2], e[3])
        assert _within(distinct, e[5], 0.05)


def test_revenue_quantiles(spark, feeds_dir):
    totals = defaultdict(list)
    for r in plain_report(jobs.star_from_feeds(spark, feeds_dir), "potential_customer"):
        if r[5] is not None:
            totals[r[4]].append(r[5])
    est = jobs.approx_customer_revenue_quantiles(spark, feeds_dir).collect()
    assert {r[0] for r in est} == set(totals)
    for country, customers, p50, p90 in est:
        values = sorted(totals[country])
        assert customers == len(values)
        slack = max(1, math.floor(0.01 * len(values)))
        for q, got in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack
