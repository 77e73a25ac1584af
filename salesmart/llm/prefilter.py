"""A fixed-size filter that spares joins the rows which cannot match."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The table takes 2 MB however many keys it stands for; with very many it lets all rows pass.
BITS = 24


def _passing(table, wanted: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(batch.num_columns - 1).to_numpy()
            found = (table.value[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) > 0
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(found == wanted))

    return run


def split_by_keys(rows: DataFrame, keys: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose column `name` may stand in keys, and the rows that surely have no match there.

    Each row is in exactly one of the two. Use it before a join of wide rows with few keys: only the
    first part needs shuffling. A null matches nothing for sure or is treated like any other value.
    """
    place = F.shiftrightunsigned(F.xxhash64(name), 64 - BITS)
    words = keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("bits"))
    found = words.toArrow()
    table = np.zeros(1 << (BITS - 6), np.uint64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    shared = rows.sparkSession.sparkContext.broadcast(table)
    placed = rows.withColumn("place of the key", place)
    return placed.mapInArrow(_passing(shared, True), rows.schema), placed.mapInArrow(_passing(shared, False), rows.schema)
