"""Mixing sources to target word counts by entropy balancing.

Every document gets a rate, the copies of it that the mix expects. Of all rates that meet each
source's target, those chosen stay closest to one copy each in relative entropy. They are the
exponential tilt exp(multiplier * size), cut at the most copies allowed, and the multiplier of a source
solves a convex dual in one variable. Newton steps for all sources run together, on the number of
documents of each source and size rather than on the documents.

Rates become copies by one shift for each source: a document has its k-th copy where rate plus a
fixed random fraction plus the shift reaches k. The shift is the one that meets the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import saved

NEWTON_STEPS = 40
#: Steps into which a shift by one copy is divided; copies within the last step are taken in part.
STEPS = 1 << 14


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(key, source_size, target) from (key, source_size): share of all sizes, dealt by weight under ceilings.

    Weights repeat over the keys in their order. No target exceeds most times its source's size, and
    what a ceiling cuts off goes to the other sources by weight. In the order of size per weight, the
    first sources stop at their ceilings and the rest share evenly what these leave.
    """
    turn = (F.row_number().over(Window.orderBy("key")) - 1) % len(weights) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn("ceiling", most * F.col("source_size"))
    order = Window.orderBy(F.col("ceiling") / F.col("weight"), "key")
    full = F.coalesce(F.sum("ceiling").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (share * F.sum("source_size").over(Window.partitionBy()) - full) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", F.when(level * F.col("weight") < F.col("ceiling"), level))
    even = F.first("level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return levels.select("key", "source_size", F.least(even * F.col("weight"), "ceiling").alias("target"))


def _rate(multiplier: Column, size: Column, most: float) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.least(multiplier * size, F.lit(50.0))))


def tilt_multipliers(counts: DataFrame, most: float) -> DataFrame:
    """(key, multiplier) from (key, target, x, words): words of all documents of relative size x.

    A Newton step that leaves the interval known to hold the solution is replaced by its middle.
    Sources with nothing to spare, whose target is all that most copies give, get no multiplier.
    """
    counts = saved(counts)
    found = counts.groupBy("key", "target").agg(F.sum("words").alias("all")).where(F.col("target") < 0.999999 * most * F.col("all"))
    found = found.select("key", "target", F.lit(0.0).alias("multiplier"), F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"))
    for _ in range(NEWTON_STEPS):
        rate = _rate(F.col("multiplier"), F.col("x"), most)
        taken = F.col("words") * rate
        sums = counts.drop("target").join(found, "key").groupBy("key", "target", "multiplier", "low", "high").agg(
            F.sum(taken).alias("taken"), F.sum(F.when(rate < most, taken * F.col("x")).otherwise(0.0)).alias("slope")
        )
        gap = F.col("taken") - F.col("target")
        sums = sums.withColumn("high", F.when(gap > 0, F.col("multiplier")).otherwise(F.col("high"))).withColumn(
            "low", F.when(gap > 0, F.col("low")).otherwise(F.col("multiplier"))
        )
        step = F.col("multiplier") - F.try_divide(gap, F.col("slope"))
        near = F.abs(gap) <= 1e-6 * F.col("target")
        middle = (F.col("low") + F.col("high")) / 2
        moved = F.when(near, F.col("multiplier")).when((step > F.col("low")) & (step < F.col("high")), step).otherwise(middle)
        found = saved(sums.select("key", "target", moved.alias("multiplier"), "low", "high", near.alias("near")))
        if not found.where("not near").take(1):
            break
        found = found.drop("near")
    return found.select("key", "multiplier")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """(doc_id, size, source_size, target, rate, taken): the words that the mix takes of each document.

    Size counts runs without ASCII white space. taken is a whole number of copies, but for the few
    documents of a source on which its target falls: their last copy is taken in part. The words
    taken so add up to the target, and equal inputs give equal results. Reads doc_id, text and source.
    Null texts have size 0 and are never taken. A null source is a source of its own, the last in
    order. Rows that repeat are further documents.
    """
    key = F.struct(F.col("source").isNull().alias("none"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"))
    words = F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")
    sized = saved(docs.select("doc_id", key.alias("key"), words.alias("size")))
    sources = sized.groupBy("key").agg(F.sum("size").alias("source_size"), F.avg(F.nullif("size", F.lit(0))).alias("mean"))
    targets = saved(source_targets(sources.drop("mean"), weights, share, most).join(sources.drop("source_size"), "key"))
    counts = sized.where("size > 0").groupBy("key", "size").count().join(targets, "key")
    tilts = tilt_multipliers(counts.select("key", "target", (F.col("size") / F.col("mean")).alias("x"), (F.col("count") * F.col("size")).alias("words")), most)

    rate = F.coalesce(_rate(F.col("multiplier"), F.col("size") / F.col("mean"), most), F.lit(float(most)))
    random = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    # the step of the shift from which on a document has its first copy; each further one comes STEPS later
    rated = saved(
        sized.join(targets, "key").join(tilts, "key", "left").withColumn("rate", rate)
        .withColumn("step", F.floor((1 - F.col("rate") - random) * STEPS)).drop("mean", "multiplier")
    )
    by_step = rated.select("key", "target", "size", F.explode(F.array(*[F.col("step") + k * STEPS for k in range(most)])).alias("step"))
    sums = by_step.groupBy("key", "target", "step").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("key").orderBy("step")) - F.col("words")
    last = (
        sums.withColumn("before", before).where((F.col("before") < F.col("target")) & (F.col("words") > 0))
        .groupBy("key").agg(F.max_by(F.struct(F.col("step").alias("last"), F.least(F.lit(1.0), (F.col("target") - F.col("before")) / F.col("words")).alias("part")), "step").alias("shift"))
        .select("key", "shift.*")
    )
    taken = F.lit(0)
    for k in range(most):
        own = F.col("step") + k * STEPS
        taken += F.when(own < F.col("last"), F.col("size")).when(own == F.col("last"), F.round(F.col("part") * F.col("size")).cast("long")).otherwise(0)
    return rated.join(last, "key", "left").select("doc_id", "size", "source_size", "target", "rate", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))
