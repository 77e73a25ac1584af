"""Training documents that hold passages of a benchmark, also with words replaced.

Spaced seeds find them: a mask names the words of a short window that count and ignores the others, so a
replaced word does no harm where a mask skips it. A few masks are chosen so that, whichever words of
an overlap are replaced, as many as the rule allows, one mask at some place sees none of them. Hashes of
the words that the masks see are joined between documents and benchmark, and around each hit the texts are
compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import saved
from salesmart.llm.text_arrays import U64, column_bytes, hash_words, mix, slices, word_bounds

#: Bits of the table that tells the tasks which hashes the benchmark may have, as a power of two: 16 MB for any benchmark.
TABLE_BITS = 27
#: Masks that a document is read with at most. Seeds get fewer words until so many suffice.
MOST_MASKS = 4
#: Beyond so many ways of replacing words, one unspaced mask is used, which needs no trying.
MOST_WAYS = 100_000


def _sees_none(mask: int, length: int, replaced: np.ndarray) -> np.ndarray:
    """For each set of replaced places, as bits, whether the mask avoids them somewhere in a passage of that length."""
    return np.any([replaced & (mask << at) == 0 for at in range(length - mask.bit_length() + 1)], axis=0)


@cache
def seed_masks(n_words: int, least: int, agree: int) -> tuple[tuple[int, ...], ...]:
    """Masks for items of n_words, each as the places that it sees. Every overlap that the rule allows has a hit of one.

    An overlap of twice `least` words or more consists of shorter ones, of which one agrees enough, and one with
    no more replaced words than a shorter one contains such a one. So the shortest overlap for each number of
    replaced words decides.
    """
    shortest = {}
    for n in range(least, 2 * least) if n_words >= least else (n_words,):
        shortest.setdefault(n * (100 - agree) // 100, n)
    length = min(shortest.values())
    unspaced = min(n // (r + 1) for r, n in shortest.items())
    if max(shortest) and sum(comb(n, r) for r, n in shortest.items()) <= MOST_WAYS:
        ways = [(n, np.array([sum(1 << i for i in places) for places in combinations(range(n), r)], np.int64)) for r, n in shortest.items()]
        for size in range(min(length // 2, 6), unspaced, -1):
            masks = [1 | sum(1 << i for i in places) for places in combinations(range(1, min(length, 13)), size - 1)]
            hits = np.stack([np.concatenate([_sees_none(mask, n, replaced) for n, replaced in ways]) for mask in masks])
            chosen, open_ways = [], np.ones(hits.shape[1], bool)
            while open_ways.any() and len(chosen) < MOST_MASKS:
                chosen.append(int(hits[:, open_ways].sum(1).argmax()))
                open_ways &= ~hits[chosen[-1]]
            if not open_ways.any():
                return tuple(tuple(i for i in range(length) if masks[c] >> i & 1) for c in chosen)
    return (tuple(range(unspaced)),)


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """A hash of the words that the mask sees from each place where it fits."""
    n = max(0, len(words) - mask[-1])
    out = np.full(n, sum(1 << i for i in mask), U64)
    for i in mask:
        out = mix(out * U64(3) + words[i : i + n])
    return out


def _bits(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the table that stand for each seed."""
    return seeds >> U64(64 - TABLE_BITS), seeds & U64((1 << TABLE_BITS) - 1)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(values))


def _item_seeds(masks: list[tuple[tuple[int, ...], ...]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Words and seeds of each item that has any words, by the masks for its length; the last are for all longer items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            for row in np.flatnonzero(np.diff(offsets)):
                part = data[offsets[row] : offsets[row + 1]]
                starts, ends, _ = word_bounds(part, np.array([0, len(part)]))
                if not len(starts):
                    continue
                words = hash_words(part, starts, ends)
                found = [_seeds(words, mask) for mask in masks[min(len(words), len(masks)) - 1]]
                seeds, places = np.concatenate(found), np.concatenate([np.arange(len(f), dtype=np.int32) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1), _lists(words.view(np.int64), [len(words)]), _lists(seeds.view(np.int64), [len(seeds)]), _lists(places, [len(seeds)])],
                    ["id", "words", "seeds", "places"],
                )

    return run


def _known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One table of seed bits for each task."""
    bits = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    for batch in batches:
        for bit in _bits(batch.column(0).to_numpy().view(U64)):
            np.bitwise_or.at(bits, bit >> U64(3), (U64(1) << (bit & U64(7))).astype(np.uint8))
    yield pa.RecordBatch.from_arrays([pa.array([bits.tobytes()])], ["bits"])


def _document_seeds(masks: list[tuple[int, ...]], table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Words of the documents that may hold an overlap, and their seeds that the table may know."""

    def known(seeds: np.ndarray) -> np.ndarray:
        one, two = ((table.value[bit >> U64(3)] >> (bit & U64(7)).astype(np.uint8)) & 1 for bit in _bits(seeds))
        return (one & two).astype(bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            for row, stop in slices(offsets):
                part = data[offsets[row] : offsets[stop]]
                starts, ends, first = word_bounds(part, offsets[row : stop + 1] - offsets[row])
                words = hash_words(part, starts, ends)
                which = np.repeat(np.arange(stop - row), np.diff(first))
                found = []
                for mask in masks:
                    seeds = _seeds(words, mask)
                    at = np.flatnonzero(known(seeds) & (which[: len(seeds)] == which[mask[-1] :][: len(seeds)]))
                    found.append((at, seeds[at]))
                at, seeds = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), words[:0])
                if not len(at):
                    continue
                by = np.argsort(at, kind="stable")
                at, seeds = at[by], seeds[by]
                docs, begin = np.unique(which[at], return_index=True)
                ends = np.append(begin[1:], len(at))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + docs)),
                        _lists(np.concatenate([words[first[d] : first[d + 1]] for d in docs]).view(np.int64), np.cumsum(first[docs + 1] - first[docs])),
                        _lists(seeds.view(np.int64), ends), _lists((at - first[which[at]]).astype(np.int32), ends),
                    ],
                    ["id", "words", "seeds", "places"],
                )

    return run


def longest_overlap(same: np.ndarray, agree: int) -> tuple[int, int, int]:
    """Length, agreeing words and start of the longest stretch in which agree percent are true; of equally long ones, the first of those that agree most."""
    right = np.append(0, np.cumsum(same))
    excess = 100 * right - agree * np.arange(len(right))
    # a stretch agrees enough if the excess at its end is no lower than at its start
    start = np.searchsorted(-np.minimum.accumulate(excess), -excess)
    length = np.arange(len(right)) - start
    ends = np.flatnonzero(length == length.max())
    end = ends[np.argmax(right[ends] - right[start[ends]])]
    return int(length[end]), int(right[end] - right[start[end]]), int(start[end])


def _overlaps(least: int, agree: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The longest overlap of each document and item over the listed distances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, columns in enumerate(zip(*(batch.column(c) for c in ("words", "passage", "shifts")), strict=True)):
                words, passage, shifts = (c.values.to_numpy() for c in columns)
                best = (0, 0, 0)
                for shift in shifts.tolist():
                    ours, theirs = words[max(0, shift) :], passage[max(0, -shift) :]
                    n = min(len(ours), len(theirs))
                    length, agreeing, start = longest_overlap(ours[:n] == theirs[:n], agree)
                    best = max(best, (length, agreeing, -start - max(0, shift)))
                if best[0] >= min(least, len(passage)):
                    rows.append(row)
                    found.append((-best[2], best[0], best[1]))
            columns = np.array(found, np.int32).reshape(-1, 3).T
            ids = (batch.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", "item_id"))
            yield pa.RecordBatch.from_arrays([*ids, *(pa.array(np.ascontiguousarray(c)) for c in columns)], ["doc_id", "item_id", "at", "n_words", "n_agree"])

    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least: int = 13, agree: int = 80) -> DataFrame:
    """(doc_id, item_id, at, n_words, n_agree): the longest overlap of each document with each benchmark item it holds.

    An overlap is a stretch of a document beside an equally long stretch of an item. It starts at word `at`
    of the document, has at least `least` words (or the whole item, if that is shorter) and agrees in
    `agree` percent of them, whichever these are. All overlaps are found, however long. Reads doc_id and
    text, and item_id and text. Null or empty texts overlap with nothing; rows that repeat change nothing.
    """
    if least < 1 or not 0 < agree <= 100:
        raise ValueError(f"least must be positive and agree a percentage above 0, not {least} and {agree}")
    kind, item_kind = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    form = "words array<long>, seeds array<long>, places array<int>"
    by_length = [seed_masks(n, least, agree) for n in range(1, least + 1)]
    items = saved(benchmark.select("item_id", "text").mapInArrow(_item_seeds(by_length), f"id {item_kind}, {form}"))
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    for row in items.select(F.explode("seeds")).mapInArrow(_known, "bits binary").toLocalIterator():
        table |= np.frombuffer(row.bits, np.uint8)
    lengths = items.select(F.least(F.size("words"), F.lit(least)).alias("n")).distinct().collect()
    masks = sorted({mask for row in lengths for mask in by_length[row.n - 1]})
    shared = docs.sparkSession.sparkContext.broadcast(table)
    marked = saved(docs.select("doc_id", "text").mapInArrow(_document_seeds(masks, shared), f"id {kind}, {form}"))

    hits = marked.select(F.col("id").alias("doc_id"), F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select("doc_id", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("at"))
    seeds = items.select(F.col("id").alias("item_id"), F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select("item_id", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("item_at"))
    pairs = hits.join(seeds, "seed").groupBy("doc_id", "item_id").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))
    passages = items.select(F.col("id").alias("passage_id"), F.col("words").alias("passage"))
    both = pairs.join(passages, F.col("item_id").eqNullSafe(F.col("passage_id"))).join(marked.select("id", "words"), F.col("doc_id").eqNullSafe(F.col("id")))
    overlaps = both.select("doc_id", "item_id", "words", "passage", "shifts").mapInArrow(_overlaps(least, agree), f"doc_id {kind}, item_id {item_kind}, at int, n_words int, n_agree int")
    return overlaps.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_words", "n_agree", (-F.col("at")).alias("back"))).alias("best")).select(
        "doc_id", "item_id", (-F.col("best.back")).alias("at"), "best.n_words", "best.n_agree"
    )
