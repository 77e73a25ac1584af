"""Removal of long byte strings that occur earlier in the corpus, found with Burrows-Wheeler transforms.

Every window of `length` bytes is led by its anchor: the smallest hash among the short strings inside
it. Equal windows have equal anchors, so windows of one anchor are compared together and no other
comparison is needed. Neighbouring windows with the same anchor form a run with a common context.

Runs whose whole context occurs earlier are settled by its hash. The other runs of an anchor that
several different contexts share, or that recurs within one, are joined into one text. Its suffixes are sorted, and intervals of
suffixes with a common prefix are extended backward through the transform, breadth first, so
prefixes are found by increasing length. The search stops at `length`: the suffixes still in one
interval start equal windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.prefilter import split_by_keys
from salesmart.llm.storage import saved
from salesmart.llm.text_arrays import _BYTE_CODES, U64, column_bytes, mix, slices

ANCHOR = 32
#: Longest run of windows that is kept as one context.
RUN = 128
#: Bytes that one transform covers, unless the contexts of a single anchor take more.
CHUNK_BYTES = 1 << 20
#: Letters by which a prefix grows in one backward extension.
STEP = 4


_FACTORS = dict(zip((1, 2, 4, 8, 16), np.random.default_rng(5).integers(1, 2**63, 5, dtype=U64) | U64(1), strict=True))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each position, built by doubling."""
    out, width = _BYTE_CODES[data], 1
    while width < ANCHOR:
        out = out[:-width] * _FACTORS[width] + out[width:]
        width *= 2
    return mix(out)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the next `width` values from each position."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def anchor_runs(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Of every run in one text: anchor hash, context hash, first window, windows, and whether the anchor recurs.

    Only a run whose anchor stands in it more than once can hold the same window twice.
    """
    if len(text) < length:
        return (np.zeros(0, U64), np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))
    grams = _gram_hashes(text)
    anchors = _least(grams, length - ANCHOR + 1)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    counts = np.diff(np.append(starts, len(anchors)))
    pieces = -(-counts // RUN)
    if pieces.max() > 1:
        within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts, left = np.repeat(starts, pieces) + within * RUN, np.repeat(counts, pieces) - within * RUN
        counts = np.minimum(left, RUN)
    last = starts + counts + length - 1 - ANCHOR
    context = counts.astype(U64)
    for offset in range(0, RUN + length, ANCHOR):
        context = mix(context * U64(3) + grams[np.minimum(starts + offset, last)])
    spans = counts + length - ANCHOR
    begin = np.cumsum(spans) - spans
    inside = np.arange(spans.sum()) + np.repeat(starts - begin, spans)
    recurs = np.add.reduceat(grams[inside] == np.repeat(anchors[starts], spans), begin, dtype=np.int32) > 1
    return anchors[starts], context, starts, counts, recurs


def _runs(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All runs; one whose context stands earlier in the batch is marked and spread by a key of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("doc_id", "ascending"), ("base", "ascending")])
            ids, bases = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            data, offsets = column_bytes(batch.column(1))
            for row, stop in slices(offsets, 8 << 20):
                found = [anchor_runs(data[offsets[i] : offsets[i + 1]], length) for i in range(row, stop)]
                doc = np.repeat(ids[row:stop], [len(x[0]) for x in found])
                anchor, context, start, count, recurs = (np.concatenate(x) for x in zip(*found, strict=True))
                start += np.repeat(bases[row:stop], [len(x[0]) for x in found])
                _, first = np.unique(mix(anchor) + context, return_index=True)
                copied = np.ones(len(doc), bool)
                copied[first] = False
                anchor[copied] = mix(doc[copied].astype(U64) * U64(31) + start[copied].astype(U64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)), pa.array(doc), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int16)), pa.array(recurs), pa.array(copied)],
                    ["anchor", "context", "doc_id", "start", "windows", "recurs", "copied"],
                )

    return run


def _of_text(runs: pa.ListScalar, base: int, size: int) -> list[np.ndarray]:
    """The columns of a document's runs, reduced to one of its texts; start, the last but one, counts from there."""
    *others, start, count = (x.to_numpy() for x in runs.values.flatten())
    here = (start >= base) & (start < base + size)
    return [*(x[here] for x in others), start[here] - np.int32(base), count[here]]


def _contexts(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text of each listed run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            for i, (doc, base, runs) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("base").to_pylist(), batch.column("runs"), strict=True)):
                text = data[offsets[i] : offsets[i + 1]]
                anchor, start, count = _of_text(runs, base, len(text))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(np.full(len(start), doc)), pa.array(start + np.int32(base)), pa.array([text[s : s + c + length - 1].tobytes() for s, c in zip(start, count, strict=True)], pa.binary())],
                    ["anchor", "doc_id", "start", "context"],
                )

    return run


def common_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of a text in order, and the number of each one's group: those with an equal first `length` bytes.

    Suffixes are sorted by doubling as far as length bytes. Position j of `forward` is where the
    suffix STEP letters later stands, the inverse of the transform's last-to-first mapping: two
    neighbours share STEP + n letters if they share STEP, and these suffixes lie in one interval of
    prefixes of length n.
    """
    size = len(text)
    key = np.zeros(size + 8, U64)
    key[:size] = text
    for width in (1, 2, 4):
        key[:-width] = (key[:-width] << U64(8 * width)) | key[width:]
    letters = key[:size] >> U64(64 - 8 * STEP)
    known, key = 8, key[:size]
    while True:
        order = np.argsort(key)
        rank = np.empty(size, np.int64)
        ranked = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        if known >= length:
            break
        later = np.zeros(size, np.int64)
        later[: size - known] = rank[known:] + 1
        key, known = (rank * (size + 1) + later).astype(U64), 2 * known
    place = np.empty(size + 1, np.int32)
    place[order] = np.arange(size)
    place[size] = size
    forward = place[np.minimum(order + STEP, size)]
    border = np.ones(size, bool)
    border[1:] = letters[order][1:] != letters[order][:-1]
    inside = np.flatnonzero(~border)
    for _ in range(STEP, length, STEP):
        interval = np.append(np.cumsum(border, dtype=np.int32), np.int32(0))  # the end of the text is like no suffix
        parted = interval[forward[inside]] != interval[forward[inside - 1]]
        border[inside[parted]] = True
        inside = inside[~parted]
    return order, np.cumsum(border)


def _repeats(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows that start earlier too, as runs, from contexts sorted by anchor."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        text, offsets = column_bytes(rows.column("context"))
        doc, start = rows.column("doc_id").to_numpy(), rows.column("start").to_numpy()
        order, group = common_prefixes(text, length)
        row = np.searchsorted(offsets, order, "right") - 1
        whole = order + length <= offsets[row + 1]
        order, group, row = order[whole], group[whole], row[whole]
        several = np.zeros(len(group), bool)
        several[1:] = group[1:] == group[:-1]
        several[:-1] |= several[1:]
        order, group, row = order[several], group[several], row[several]
        at = start[row] + order - offsets[row]
        by = np.lexsort((at, doc[row], group))
        group, ids, at = group[by], doc[row][by], at[by]
        later = np.zeros(len(by), bool)
        later[1:] = (group[1:] == group[:-1]) & ((ids[1:] != ids[:-1]) | (at[1:] != at[:-1]))
        ids, at = ids[later], at[later]
        by = np.lexsort((at, ids))
        ids, at = ids[by], at[by]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (at[1:] > at[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(ids))[: len(first)] - 1
        return pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(at[first].astype(np.int32)), pa.array((at[last] - at[first] + 1).astype(np.int32))], ["doc_id", "start", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("context").nbytes
            if size < CHUNK_BYTES:
                continue
            rows = pa.Table.from_batches(held)
            anchor = rows.column("anchor").to_numpy()
            cuts = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            if len(cuts):
                yield compare(rows.slice(0, cuts[-1]))
                held = rows.slice(cuts[-1]).combine_chunks().to_batches()
                size = sum(b.column("context").nbytes for b in held)
        if held:
            yield compare(pa.Table.from_batches(held))

    return run


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Takes the covered bytes out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column("text"))
            sizes, removed, spans, kept = [], [], [], []
            for i, (base, runs) in enumerate(zip(batch.column("base").to_pylist(), batch.column("runs"), strict=True)):
                text = data[offsets[i] : offsets[i + 1]]
                gone = np.zeros(len(text) + 1, np.int32)
                if runs.is_valid:
                    start, count = _of_text(runs, base, len(text))
                    np.add.at(gone, start, 1)
                    np.add.at(gone, start + count + length - 1, -1)
                covered = np.cumsum(gone)[:-1] > 0
                sizes.append(len(text))
                removed.append(int(covered.sum()))
                spans.append(int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum()))
                kept.append(text[~covered].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def _placed(texts: DataFrame) -> DataFrame:
    """Distinct texts of each doc_id with base, the byte at which a text begins if those of its id stand one after the other.

    Only rows whose id repeats are moved. Rows without an id stay as they are.
    """
    listed = texts.where("doc_id is not null")
    repeated = saved(listed.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    first = F.lit(0).alias("base")
    if repeated.isEmpty():
        return texts.select("doc_id", "text", first)
    several, single = split_by_keys(listed, repeated, "doc_id")
    before = Window.partitionBy("doc_id").orderBy("text").rowsBetween(Window.unboundedPreceding, -1)
    placed = several.distinct().select("doc_id", "text", F.coalesce(F.sum(F.octet_length("text")).over(before), F.lit(0)).cast("int").alias("base"))
    return saved(placed).unionByName(single.select("doc_id", "text", first)).unionByName(texts.where("doc_id is null").select("doc_id", "text", first))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text without the strings that occur earlier.

    A byte goes if a string of `length` bytes (a multiple of four, 64 at least) that covers it also
    starts earlier: in a document with a smaller doc_id, or earlier in the same one. Strings are
    judged on the input, may overlap, and never cross documents. n_spans counts the removed stretches
    and kept holds the remaining UTF-8 bytes, which may begin or end inside a character. Reads doc_id
    and text; a null text counts as empty, and so do rows without an id, whose text cannot be ordered.
    Rows that repeat both come back once. Different texts of one doc_id come back as a row each, and count
    as parts of one document, in the order of their bytes.
    """
    if length % STEP or length < 2 * ANCHOR:
        raise ValueError(f"length must be a multiple of {STEP} and at least {2 * ANCHOR}, not {length}")
    texts = _placed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    listed = texts.where("doc_id is not null")
    runs = listed.mapInArrow(_runs(length), "anchor long, context long, doc_id long, start int, windows short, recurs boolean, copied boolean")
    anchor = Window.partitionBy("anchor")
    earlier = F.lag("context").over(anchor.orderBy("context", "doc_id", "start"))
    judged = saved(
        runs.select("*", earlier.alias("earlier"), (F.min("context").over(anchor) != F.max("context").over(anchor)).alias("mixed"))
        .withColumn("copied", F.col("copied") | F.coalesce(F.col("earlier") == F.col("context"), F.lit(False)))
        .where("copied or mixed or recurs")
        .select("anchor", "doc_id", "start", "windows", "copied")
    )
    open_runs = judged.where("not copied").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("runs"))
    repeats = (
        split_by_keys(listed, open_runs, "doc_id")[0].join(open_runs, "doc_id")
        .mapInArrow(_contexts(length), "anchor long, doc_id long, start int, context binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_repeats(length), "doc_id long, start int, windows int")
    )
    covered = saved(
        judged.where("copied").select("doc_id", "start", F.col("windows").cast("int").alias("windows")).unionByName(repeats)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    )
    likely, untouched = split_by_keys(texts, covered, "doc_id")
    whole = untouched.withColumn("runs", F.lit(None).cast(covered.schema["runs"].dataType))
    return likely.join(covered, "doc_id", "left").unionByName(whole).mapInArrow(_cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
