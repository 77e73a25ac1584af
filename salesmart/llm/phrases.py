"""Phrases of two and three words that stand together more often than their parts do apart.

Candidates are found level by level, as in Apriori: a phrase can only be frequent if its parts are. Pairs
are counted where both words may be frequent, triples where both pairs may be; fixed-size bit tables
answer that in the tasks, and never wrongly with no. Texts are read once for each level.

The best candidates of every language, a list of bounded size, then go to all tasks as double-array
tries with all their parts. There the states of all text positions advance together, word by word, and the
states that they reach are counted. The sums over all tasks give the counts and scores that are returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import saved
from salesmart.llm.text_arrays import U64, column_bytes, hash_words, mix, slices

#: Text bytes handled at once.
TEXT_BYTES = 4 << 20
#: The bit table of frequent keys takes 8 MB however many there are; with very many it rules out less.
TABLE_BITS = 26
#: Phrases in one trie. More take further tries.
TRIE_PHRASES = 1 << 17
#: Places tried for the children of a state before the trie grows.
TRIE_TRIES = 1000
#: Shares of a language's phrases that are ranked apart before its best ones meet.
SHARES = 64

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _BREAKS.copy()
_GAPS[[0x20, 0x09]] = True


class Words(NamedTuple):
    """Every word of some texts, in order."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray  # row of the batch that each word stands in
    keys: np.ndarray  # the word within its language, as a 64-bit hash
    leads: np.ndarray  # whether the next word belongs to the same piece


def _pair_keys(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mix(first * U64(3) + last)


def _read(batch: pa.RecordBatch) -> Iterator[Words]:
    """The words of a batch with the columns lang, seed and text."""
    seeds = batch.column(1).to_numpy().view(U64)
    data, offsets = column_bytes(batch.column(2))
    for row, stop in slices(offsets, TEXT_BYTES):
        part, at = data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        if not len(part):
            continue
        edge = np.zeros(len(part) + 1, bool)
        edge[at] = True
        solid = ~_GAPS[part]
        before = np.append(False, solid[:-1]) & ~edge[:-1]
        after = np.append(solid[1:], False) & ~edge[1:]
        starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
        if not len(starts):
            continue
        rows = np.searchsorted(at, starts, "right") - 1
        piece = np.cumsum(_BREAKS[part])[starts] + rows
        leads = np.append((piece[1:] == piece[:-1]) & (rows[1:] == rows[:-1]), False)
        keys = mix(hash_words(part, starts, ends) ^ seeds[row + rows])
        yield Words(part, starts, ends, row + rows, keys, leads)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in _read(batch):
            keys, first, n = np.unique(words.keys, return_index=True, return_counts=True)
            text = words.data.tobytes()
            names = [text[a:b].lower() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
            langs = batch.column(0).take(pa.array(words.rows[first]))
            yield pa.RecordBatch.from_arrays([langs, pa.array(keys.view(np.int64)), pa.array(names, pa.binary()), pa.array(n)], ["lang", "key", "word", "n"])


def _bit_table(keys: DataFrame) -> np.ndarray:
    """Bits that are set for every key, and for few others."""
    place = F.shiftrightunsigned("key", 64 - TABLE_BITS)
    words = keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("bits"))
    found = words.toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), U64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(U64)
    return table


def _may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> U64(64 - TABLE_BITS)
    return (table[(place >> U64(6)).astype(np.int64)] >> (place & U64(63))) & U64(1) > 0


def _distinct(one: np.ndarray, two: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """The distinct pairs of the values at the same places, with their number."""
    _, at, n = np.unique(_pair_keys(one, two), return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(one[at].view(np.int64)), pa.array(two[at].view(np.int64)), pa.array(n)], [*names, "n"])


def _count_pairs(frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of neighbouring words that may both be frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _read(batch):
                good = _may_hold(frequent.value, words.keys)
                at = np.flatnonzero(words.leads[:-1] & good[:-1] & good[1:])
                yield _distinct(words.keys[at], words.keys[at + 1], ["first", "last"])

    return run


def _count_triples(frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Triples of words as two overlapping pairs that may both be frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _read(batch):
                pairs = _pair_keys(words.keys[:-1], words.keys[1:])
                good = words.leads[:-1] & _may_hold(frequent.value, pairs)
                at = np.flatnonzero(good[:-1] & good[1:])
                yield _distinct(pairs[at], pairs[at + 1], ["head", "tail"])

    return run


def _name_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = _pair_keys(*(batch.column(i).to_numpy().view(U64) for i in (0, 1)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], [*batch.schema.names, "key"])


class PhraseTrie:
    """A double-array trie over word codes: from state s, the code c leads to t = base[s] + c if check[t] is s."""

    def __init__(self, phrases: list[list[int]]):
        """phrases are lists of word keys; every phrase also adds its parts."""
        parts = {tuple(p[i:j]) for p in phrases for i in range(len(p)) for j in range(i + 1, len(p) + 1)}
        self.words = np.unique(np.array([p[0] for p in parts if len(p) == 1], U64))
        code = {w: i for i, w in enumerate(self.words.tolist())}
        size = len(code) + 4 * len(parts) + 2
        self.base, self.check = np.zeros(size + len(code), np.int64), np.full(size + len(code), -1, np.int64)
        self.check[1 : len(code) + 1] = 0
        self.base[0] = 1
        self.state_of = {(w,): i + 1 for w, i in code.items()}
        random = np.random.default_rng(1)
        for length in range(2, max(map(len, parts), default=0) + 1):
            children: dict[int, list[tuple[int, ...]]] = {}
            for p in sorted(q for q in parts if len(q) == length):
                children.setdefault(self.state_of[p[:-1]], []).append(p)
            # states with many children come first, while there is room for them
            for state, below in sorted(children.items(), key=lambda c: -len(c[1])):
                codes = np.array([code[p[-1]] for p in below])
                bases = (int(random.integers(1, size)) for _ in range(TRIE_TRIES))
                base = next((b for b in bases if (self.check[b + codes] < 0).all()), None)
                if base is None:
                    base, size = len(self.base), len(self.base) + 1
                    self.base = np.append(self.base, np.zeros(len(code) + 1, np.int64))
                    self.check = np.append(self.check, np.full(len(code) + 1, -1, np.int64))
                self.base[state] = base
                self.check[base + codes] = state
                self.state_of |= {p: base + code[p[-1]] for p in below}

    def advance(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The next state of each position, or -1 where no phrase goes on."""
        to = self.base[states] + codes
        return np.where((states >= 0) & (codes >= 0) & (self.check[to] == states), to, -1)

    def count(self, keys: np.ndarray, leads: np.ndarray) -> np.ndarray:
        """How often each state is reached from any of the positions."""
        codes = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        codes = np.where(self.words[codes] == keys, codes, -1)
        states, at, total = np.zeros(len(keys), np.int64), np.arange(len(keys)), np.zeros(len(self.base), np.int64)
        while len(at):
            states = self.advance(states, codes[at])
            at, states = at[states >= 0], states[states >= 0]
            total += np.bincount(states, minlength=len(total))
            on = leads[at]
            at, states = at[on] + 1, states[on]
        return total


def _count_states(trie) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(trie.value.base), np.int64)
        for batch in batches:
            for words in _read(batch):
                total += trie.value.count(words.keys, words.leads)
        reached = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(reached), pa.array(total[reached])], ["state", "n"])

    return run


def _exact_counts(texts: DataFrame, best: DataFrame) -> DataFrame:
    """(key, n) of the best phrases and their parts, counted by tries."""
    spark, counts = texts.sparkSession, None
    shards = best.count() // TRIE_PHRASES + 1
    for shard in range(shards):
        rows = best.where(F.pmod("key", F.lit(shards)) == shard).select("key", "first", "middle", "last", "head", "tail").collect()
        if not rows:
            continue
        unsigned = lambda *keys: [k % 2**64 for k in keys if k is not None]
        trie = PhraseTrie([unsigned(r.first, r.middle, r.last) for r in rows])
        named = {}
        for r in rows:
            one, *two, three = unsigned(r.first, r.middle, r.last)
            named |= {trie.state_of[one,]: r.first, trie.state_of[three,]: r.last, trie.state_of[one, *two, three]: r.key}
            if two:
                named |= {trie.state_of[one, *two]: r.head, trie.state_of[*two, three]: r.tail}
        names = spark.createDataFrame(list(named.items()), "state long, key long")
        found = texts.mapInArrow(_count_states(spark.sparkContext.broadcast(trie)), "state long, n long").groupBy("state").agg(F.sum("n").alias("n"))
        part = found.join(F.broadcast(names), "state").select("key", "n")
        counts = part if counts is None else counts.unionByName(part)
    return texts.sparkSession.createDataFrame([], "key long, n long") if counts is None else saved(counts.distinct())


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds a, l, r and score: counts of the phrase, and of the two parts at the cut that scores lowest."""
    for part, name in (("key", "a"), ("first", "n_first"), ("last", "n_last"), ("head", "n_head"), ("tail", "n_tail")):
        named = counts.select(F.col("key").alias(part), F.col("n").alias(name))
        phrases = phrases.join(named, part, "left" if part in ("head", "tail") else "inner")
    cut = "struct((1000000BD * cast(a AS decimal(15,0)) * cast(a AS decimal(15,0))) div (cast({0} AS decimal(19,0)) * cast({1} AS decimal(19,0))) AS score, {2} AS k, {0} AS l, {1} AS r)"
    early = F.expr(cut.format("n_first", "coalesce(n_tail, n_last)", 1))
    late = F.when(F.col("n_head").isNotNull(), F.expr(cut.format("n_head", "n_last", 2)))
    return phrases.withColumn("cut", F.least(early, late)).select("*", "cut.score", "cut.l", "cut.r").drop("cut", "n_first", "n_last", "n_head", "n_tail")


def _in_reach(scored: DataFrame, most: int) -> DataFrame:
    """Phrases that fewer than `most` of their language surpass in score and count.

    Each is also among the first of any share of the phrases, so only the first of each share meet in one task.
    """
    for keys in (["lang", F.pmod("key", F.lit(SHARES))], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"))
        scored = scored.withColumn("place", F.rank().over(order)).where(F.col("place") <= most)
    return scored


def _ranked(scored: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)


def mine_phrases(docs: DataFrame, least: int = 10, most: int = 2000, covered: int = 50) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the first `most` phrases of two and three words of each language.

    a counts a phrase; cutting it in two gives l and r, the counts of its parts, and the score
    1,000,000 * a * a / (l * r), rounded down. The lowest-scoring cut counts, and the earliest of those. n counts all words of the
    language. Phrases found fewer than `least` times are left out, and so are those of which `covered` percent or more
    stand inside one longer phrase. Equal scores are ordered by count, then by phrase.

    Words are runs without blanks and tabs, A-Z lower-cased; a phrase ends at .,;:!? and line breaks. Reads lang
    and text; other columns are ignored. A null lang is the language "und", a null text is empty. Repeated
    rows count each time. No documents, or none with a frequent phrase, give no rows.
    """
    share = docs.sparkSession.sparkContext.broadcast
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), "text")
    often = F.col("n") >= least
    words = saved(texts.mapInArrow(_count_words, "lang string, key long, word binary, n long").groupBy("lang", "key", "word").agg(F.sum("n").alias("n")))
    frequent = saved(words.where(often))  # read many times below, and far fewer than all words
    pairs = texts.mapInArrow(_count_pairs(share(_bit_table(frequent))), "first long, last long, n long").groupBy("first", "last").agg(F.sum("n").alias("n"))
    pairs = saved(pairs.where(often).mapInArrow(_name_pairs, "first long, last long, n long, key long"))
    triples = texts.mapInArrow(_count_triples(share(_bit_table(pairs))), "head long, tail long, n long").groupBy("head", "tail").agg(F.sum("n").alias("n"))
    triples = saved(triples.where(often).withColumn("key", F.xxhash64("head", "tail")))

    longer = triples.select(F.explode(F.array("head", "tail")).alias("key"), F.col("n").alias("longer")).groupBy("key").agg(F.max("longer").alias("longer"))
    alone = pairs.join(longer, "key", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("n")))
    heads = pairs.select(F.col("key").alias("head"), "first", F.col("last").alias("middle"))
    tails = pairs.select(F.col("key").alias("tail"), "last")
    phrases = triples.join(heads, "head").join(tails, "tail").unionByName(alone.drop("longer"), allowMissingColumns=True).drop("n")
    counts = frequent.select("key", "n").unionByName(pairs.select("key", "n")).unionByName(triples.select("key", "n"))
    scored = _scored(phrases.join(frequent.select(F.col("key").alias("first"), "lang"), "first"), counts)
    # equal scores are told apart by their words, which only those in reach of the last place need
    near = _in_reach(scored, most)
    for part in ("first", "middle", "last"):
        near = near.join(frequent.select(F.col("key").alias(part), F.col("word").cast("string").alias(f"{part} word")), part, "left")
    named = near.withColumn("phrase", F.concat_ws(" ", "first word", "middle word", "last word"))
    best = saved(_ranked(named, most).select("lang", "key", "first", "middle", "last", "head", "tail", "phrase"))

    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return _ranked(_scored(best, _exact_counts(texts, best)), most).join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
