"""Storage, gates, serving load and the flow, on small tables the tests build."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from salesmart.operators import quality
from salesmart.plans.silver import Star
from salesmart.sources.storage import TableStore


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="salesmart-store-"))


def test_replace_keeps_old_version_when_gate_fails(spark):
    store = _store(spark)
    store.replace("t", spark.createDataFrame([(1,), (2,)], "k int"))

    def refuse(df):
        raise quality.QualityGateError("no")

    with pytest.raises(quality.QualityGateError):
        store.replace("t", spark.createDataFrame([(3,)], "k int"), refuse)
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2]
    store.replace("t", spark.createDataFrame([(3,)], "k int"))
    assert [r.k for r in store.read("t").collect()] == [3]


def test_interrupted_replacement_is_finished_later(spark):
    store = _store(spark)
    store.replace("t", spark.createDataFrame([(1,)], "k int"))
    spark.createDataFrame([(8,)], "k int").write.parquet(store.path("_staging/u"))  # stopped before its checks
    assert not store.exists("u")
    store.stage("t", spark.createDataFrame([(9,)], "k int"))  # stopped before it was put in place
    assert [r.k for r in spark.read.parquet(store.path("t")).collect()] == [1]
    assert [r.k for r in store.read("t").collect()] == [9]
    assert [r.k for r in spark.read.parquet(store.path("t")).collect()] == [9]


def test_new_table_is_written_once(spark):
    store = _store(spark)
    names = lambda path: {n for n in os.listdir(path) if n.startswith("part-")}
    store.stage("bronze/t", spark.createDataFrame([(1,), (2,)], "k int"))
    checked = names(store.path("_staging/bronze/t"))
    assert sorted(r.k for r in store.read("bronze/t").collect()) == [1, 2]
    assert names(store.path("bronze/t")) == checked
    assert spark.read.parquet(store.path("_staging/bronze/t")).count() == 0


def test_replaced_table_is_written_once(spark, monkeypatch):
    store = _store(spark)
    names = lambda path: {n for n in os.listdir(path) if n.startswith("part-")}
    store.replace("t", spark.createDataFrame([(0,)], "k int"))
    store.stage("t", spark.range(1, 4, 1, 3).selectExpr("cast(id AS int) AS k"))
    checked = names(store.path("_staging/t"))
    move, moved = store._move, []

    def stop_after_one(source, target):
        if moved:
            raise KeyboardInterrupt
        moved.append(move(source, target))

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "_move", stop_after_one)
        store.read("t")
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2, 3]
    assert names(store.path("t")) >= checked
    assert spark.read.parquet(store.path("_staging/t")).count() == 0


def test_no_refused_or_replaced_rows_stay_in_storage(spark):
    store = _store(spark)

    def refuse(df):
        raise quality.QualityGateError("no")

    for name in ("first", "second", "last"):
        store.replace("t", spark.createDataFrame([(name,)], "k string"))
    with pytest.raises(quality.QualityGateError):
        store.replace("t", spark.createDataFrame([("refused",)], "k string"), refuse)
    held = spark.read.option("recursiveFileLookup", True).parquet(store.path("t"), store.path("_staging/t"))
    assert [r.k for r in held.collect()] == ["last"]


def test_table_can_be_made_from_its_own_rows(spark):
    store = _store(spark)
    store.replace("t", spark.createDataFrame([(1,)], "k int"))
    store.replace("t", store.read("t").unionByName(spark.createDataFrame([(2,)], "k int")))
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2]


def test_checks_fail_on_broken_tables(spark):
    dup = spark.createDataFrame([(7, "a"), (7, "b"), (None, "c"), (8, "d")], "cst_id int, name string")
    pk = quality.primary_key_check(dup, "dim_customer", "cst_id").collect()[0]
    assert (pk.violations, pk.passed) == (3, False)
    fits = {r.check_name: r.violations for r in quality.column_fit_check(
        spark.createDataFrame([("a" * 255,), ("b" * 256,), (None,)], "name string"), "t").collect()}
    assert fits == {"fits:name": 1}
    fact = spark.createDataFrame([(1,), (2,), (None,), (2,)], "cst_id int")
    dim = spark.createDataFrame([(1,)], "cst_id int")
    fk = quality.foreign_key_check(fact, "cst_id", dim, "cst_id").collect()[0]
    assert (fk.violations, fk.passed) == (2, False)
    empty = quality.not_empty_check(spark.createDataFrame([], "k int"), "t").collect()[0]
    assert (empty.violations, empty.passed) == (1, False)
    cal = quality.calendar_check(spark.range(3).select(F.col("id").alias("date_key")), 4).collect()[0]
    assert cal.violations == 1


def _tiny_star(spark, dup_fact=False):
    cust = spark.createDataFrame([(1, "Ana Li", "X")], "cst_id int, full_name string, country string")
    prod = spark.createDataFrame([(10, "K-1")], "prd_id int, prd_key string")
    cal = spark.createDataFrame([(20200101, dt.date(2020, 1, 1))], "date_key int, full_date date")
    rows = [("SO1", 10, 1, 20200101)] + ([("SO1", 10, 1, 20200101)] if dup_fact else [])
    fact = spark.createDataFrame(rows, "sls_ord_id string, prd_id int, cst_id int, sls_date_id int")
    return Star(cust, prod, cal, fact)


def test_csv_landing_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-csv-")
    path = os.path.join(folder, "feed.csv")
    with open(path, "w", newline="") as out:
        out.write("a,b,c\r\n,\"Q \",x\r\nshort\r\n1,2,3,4\r\n 1 ,,3\r\n")
    from salesmart.sources.feeds import misfit_fields, read_csv_feed, read_csv_lines

    lines = read_csv_lines(spark, path)
    assert [tuple(r)[:3] for r in lines.collect() if r._misfit is None] == [(None, "Q ", "x"), (" 1 ", None, "3")]
    assert sorted(tuple(r) for r in misfit_fields(lines).collect()) == [(1, ["short"]), (4, ["1", "2", "3", "4"])]
    with pytest.raises(Exception, match="wrong number of fields"):  # never cut or padded
        read_csv_feed(spark, path).select("b").collect()


def test_csv_export_without_line_breaks_in_values_is_split_among_tasks(spark, tmp_path):
    from salesmart.sources.feeds import read_csv_feed

    plain, broken = tmp_path / "plain.csv", tmp_path / "broken.csv"
    rows = "".join(f'{i},"x, ""{i}"""\n' for i in range(1000))
    plain.write_text("a,b\n" + rows)
    broken.write_text("a,b\n" + rows + '1000,"two\nlines"\n')
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in old:
        spark.conf.set(key, "2k")
    try:
        feeds = [read_csv_feed(spark, str(path), multi_line=True) for path in (plain, broken)]
        tasks = [len({r.task for r in df.select("a", F.spark_partition_id().alias("task")).collect()}) for df in feeds]
        found = [{(r.a, r.b) for r in df.collect()} for df in feeds]
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert tasks[0] > 1 and tasks[1] == 1
    assert found[0] == {(str(i), f'x, "{i}"') for i in range(1000)}
    assert found[1] == found[0] | {("1000", "two\nlines")}


def test_csv_values_with_doubled_quotes(spark):
    folder = tempfile.mkdtemp(prefix="salesmart-csv-")
    path = os.path.join(folder, "feed.csv")
    with open(path, "w", newline="") as out:
        out.write('id,name\r\n1,"4"" pipe"\r\n2,"back\\slash, comma"\r\n3,"""all"""\r\n')
    from salesmart.sources.feeds import read_csv_feed

    rows = [tuple(r) for r in read_csv_feed(spark, path).collect()]
    assert rows == [("1", '4" pipe'), ("2", "back\\slash, comma"), ("3", '"all"')]
