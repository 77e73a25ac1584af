"""Samples of a fixed size, the same in every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """At most `size` rows in a random but fixed order: those whose key columns hash lowest.

    Only about as many rows as are wanted leave their tasks, however many partitions there are. That takes rows
    with different keys; of those with the same keys, all or none pass the first filter. Counts the rows, so
    have them stored.
    """
    place, total = F.xxhash64(*keys), rows.count()
    wanted = 1.2 * size + 100
    if total > wanted:
        rows = rows.where(place < int((wanted / total - 0.5) * 2**64))
    return rows.orderBy(place, *keys).limit(size)
