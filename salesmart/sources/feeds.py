"""Read the six raw feeds.

Feeds arrive either as CSV exports with a header (every field text, an empty
field NULL, spaces kept) or as Parquet copies with the same string columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.schemas import FEEDS, REQUIRED_FEED_COLUMNS


def read_parquet_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_parquet_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six feeds from a folder of ``<name>.parquet`` tables, every column they hold."""
    return {name: read_parquet_feed(spark, folder, name) for name in FEEDS}


def text_schema(names) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def read_warehouse_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The columns the warehouse jobs use, read under a declared all-text schema.

    A feed that lacks one of them stops the job here: under the declared schema
    the column would read as NULL.
    """
    root = folder.rstrip("/")
    for name in FEEDS:
        missing = set(REQUIRED_FEED_COLUMNS[name]) - set(spark.read.parquet(f"{root}/{name}.parquet").columns)
        if missing:
            raise ValueError(f"{name} lacks the columns {', '.join(sorted(missing))}")
    return {
        name: spark.read.schema(text_schema(REQUIRED_FEED_COLUMNS[name])).parquet(f"{root}/{name}.parquet")
        for name in FEEDS
    }


#: Column with the whole text of a CSV line whose number of fields differs from the header's.
MISFIT = "_misfit"
#: One field of a line that starts with a comma: quoted, with quotes inside written twice, or plain.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def _has_split_values(spark: SparkSession, path: str) -> bool:
    """Whether any quoted value of a CSV export spans lines.

    Only then does a line hold an odd number of quotes. Blank lines count too: they can belong to a value,
    and those with spaces are lines of one field, which a reader that works line by line would skip.
    """
    line = F.col("value")
    quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"'), F.lit("")))
    return not spark.read.text(path).where((quotes % 2 == 1) | ((line != "") & (F.trim(line) == ""))).isEmpty()


def read_csv_lines(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A CSV export with a header: all columns text, empty fields NULL, spaces kept, and the column MISFIT.

    MISFIT is NULL for sound lines, and holds the line as it stands where it has more or fewer fields than the
    header. A quote inside a quoted value is written twice, as in standard exports. ``multi_line`` allows quoted values
    spanning lines. Where there are any, each file is read by one task, so a large export should come in several
    files; without any, Spark splits the files among all tasks.
    """
    multi_line = multi_line and _has_split_values(spark, path)
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("columnPruning", False)  # fields are counted only if all are read
        .option("encoding", "UTF-8")
        .option("escape", '"')
    )
    schema = text_schema([*reader.csv(path).columns, MISFIT])
    return reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", MISFIT).schema(schema).csv(path)


def read_csv_feed(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The rows of a CSV export, which must all have as many fields as the header: another line stops the job."""
    lines = read_csv_lines(spark, path, multi_line)
    stop = F.raise_error(F.concat(F.lit(f"{path} has a line with a wrong number of fields: "), F.substring(MISFIT, 1, 200)))
    return lines.where(F.when(F.col(MISFIT).isNull(), True).otherwise(stop.cast("boolean"))).drop(MISFIT)


def misfit_fields(lines: DataFrame) -> DataFrame:
    """(fields, field_values) of the lines that do not fit their header: every field in order, empty ones NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), MISFIT), F.lit(_FIELD), F.lit(1))
    bare = lambda v: F.when(v.startswith('"'), F.replace(v.substr(F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"'))).otherwise(v)
    values = F.transform(raw, lambda v: F.nullif(bare(v), F.lit("")))
    # Spark refuses to read this column alone, so a condition that always holds reads another one too
    other = F.coalesce(F.length(lines.columns[0]), F.lit(0)) >= 0
    return lines.where(F.col(MISFIT).isNotNull() & other).select(F.size(values).alias("fields"), values.alias("field_values"))
