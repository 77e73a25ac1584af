"""A stored warehouse that grows by exports, loses customers and answers reports later, against full rebuilds."""

import tempfile
from collections import Counter

import pytest

from helpers import data_dir
from salesmart.plans import changes
from salesmart.sources.feeds import misfit_fields, read_csv_feed, read_csv_lines, read_parquet_feeds
from salesmart.sources.storage import TableStore


def rows(df):
    return Counter(map(repr, df.collect()))


def new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="salesmart-store-"))


@pytest.fixture(scope="module")
def feeds(spark):
    """A third of the smallest feeds' customers, and all of their sales and products."""
    return read_parquet_feeds(spark, data_dir("sf0.001"))


def test_changes_between_two_states(spark):
    schema = "k string, a int, b string"
    one = spark.createDataFrame([("same", 1, None), ("old", 1, "x"), ("b", 1, None), (None, 1, "x"), ("two", 1, "x"), ("two", 2, "y"), ("swap", 1, "x"), ("swap", 2, "y")], schema)
    two = spark.createDataFrame([("same", 1, None), ("new", 1, "x"), ("b", 1, ""), (None, 2, "x"), ("two", 2, "y"), ("two", 1, "x"), ("swap", 2, "y"), ("swap", 2, "x")], schema)
    found = {r.row_key: (r.change, r.changed_columns) for r in changes.table_changes(one, two, "k").collect()}
    assert found == {"old": ("removed", None), "new": ("added", None), "b": ("changed", ["b"]), None: ("changed", ["a"]), "swap": ("changed", ["a"])}
    back = {r.row_key: r.change for r in changes.table_changes(two, one, "k").collect()}
    assert back == {k: {"added": "removed", "removed": "added"}.get(c, c) for k, (c, _) in found.items()}
    assert changes.table_changes(one, one, "k").isEmpty()


def test_lines_that_do_not_fit_their_header(spark, tmp_path):
    (tmp_path / "feed.csv").write_text('a,b,c\n1,"x, ""y""\nz",3\n1,2\n,"q"" ,\nr", 4 ,x\n\n5,,6\n')
    lines = read_csv_lines(spark, str(tmp_path), multi_line=True)
    assert [tuple(r) for r in lines.where("_misfit is null").drop("_misfit").collect()] == [("1", 'x, "y"\nz', "3"), ("5", None, "6")]
    assert sorted((r.fields, r.field_values) for r in misfit_fields(lines).collect()) == [(2, ["1", "2"]), (4, [None, 'q" ,\nr', " 4 ", "x"])]
    with pytest.raises(Exception, match="wrong number of fields"):
        read_csv_feed(spark, str(tmp_path), multi_line=True).collect()
    assert read_csv_lines(spark, str(tmp_path), multi_line=True).select("a").count() == 4
