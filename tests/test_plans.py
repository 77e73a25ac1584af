"""Physical plans: no cartesian products, no Python UDFs, pre-shuffle limits on top-k ranks."""

import contextlib
import io

from salesmart import jobs
from salesmart.plans import reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_fact_build_has_no_cartesian_or_nested_loop(spark, feeds_dir):
    plan = _plan(jobs.star_from_feeds(spark, feeds_dir).fact_sales)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_no_python_udf_in_reports(spark, feeds_dir):
    for name in ("sales_by_region", "potential_customer", "customer_summary", "feed_profile",
                 "sales_match_rejects", "first_purchase_cohort"):
        plan = _plan(getattr(jobs, name)(spark, feeds_dir))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_global_rank_is_not_a_single_partition_window(spark, feeds_dir):
    plan = _plan(jobs.potential_customer(spark, feeds_dir))
    assert "hashpartitioning(_slice" in plan.replace(" ", "")


def test_top_k_limits_before_the_shuffle(spark, feeds_dir):
    star = jobs.star_from_feeds(spark, feeds_dir)
    plan = _plan(reports.top_customers_per_country(star))
    assert "WindowGroupLimit" in plan
