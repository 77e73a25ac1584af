"""Similarity join on word n-gram sets, by partition-and-enumerate signatures.

Sets are put into bands of nearly equal size. Two sets of a band whose Jaccard similarity reaches the
threshold differ in at most k elements, k following from the band's largest size. The hash range
of the elements is cut into more than k parts, so such sets differ in k parts at most. All parts are put
in one order, the fullest first, in which a part with its content has the same place in every set. Then the
first k + 1 parts of two such sets have one in common, and the first k + 2 have two. Each set issues a
signature for each of the first k + 1; where k is small and parts hold little, for each pair of the
first k + 2. Sets that are similar enough so always share a signature, and unlike sets seldom do, as
full parts seldom agree by chance.

Sharing signatures only proposes links. Sets that are chained together by them are first compared by
short sketches, which rule out most unlike pairs and never a link. Only the texts of sets that are
still chained then are brought together, in blocks of bounded size, and links are verified on the
whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.components import components
from salesmart.llm.prefilter import split_by_keys
from salesmart.llm.storage import saved
from salesmart.llm.text_arrays import U64, mix, shingle_sets

#: Bits of a signature that name its band. The rest is a hash.
BAND_BITS = 8
#: Up to so many differing elements, signatures stand for pairs of parts: 15 pairs at most.
MOST_FOR_PAIRS = 4
#: Shingles on one side of a comparison block, about 10 MB of text.
BLOCK_SHINGLES = 1 << 20
#: The same for sketches, which take at most half a byte for a shingle.
BLOCK_SKETCHED = 1 << 22
#: What a set counts in a block besides its shingles, which bounds the sets of a block.
SET_WEIGHT = 200
#: Longest sketch. Beyond about two million shingles a sketch rules out less.
SKETCH_BITS = 1 << 22
_SKETCH_WORDS = 64
SIGNED_AT_ONCE = 500


def size_bands(percent: int, largest: int = 1 << 31) -> np.ndarray:
    """First size of each band; a set can only match sets of its own band and the ones beside it."""
    first = [1]
    while first[-1] < largest:
        first.append(first[-1] * 100 // percent + 1)
    return np.array(first)


def most_different(total: int, percent: int) -> int:
    """Most elements that two sets of so many elements together may not share at the threshold."""
    return total * (100 - percent) // (100 + percent)


def set_signatures(items: np.ndarray, bands: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a sorted set of hashes, for its own band and for the next, which smaller sets also join."""
    band = int(np.searchsorted(bands, len(items), "right")) - 1
    sums = np.zeros(len(items) + 1, U64)
    np.cumsum(mix(items + U64(1)), out=sums[1:])
    out = []
    for tag in (band, band + 1):
        most = most_different(2 * int(bands[tag + 1] - 1), percent)
        together = 2 if most <= MOST_FOR_PAIRS else 1
        parts = most + most // 3 + together
        cuts = (np.arange(1, parts) / parts * 2.0**64).astype(U64)
        at = np.concatenate([[0], np.searchsorted(items, cuts), [len(items)]])
        contents = mix(sums[at[1:]] - sums[at[:-1]] + np.arange(parts, dtype=U64) * U64(0x9E3779B97F4A7C15) + U64(tag << 40))
        fullness = np.minimum(np.diff(at), 255).astype(U64)
        fullest = np.sort((U64(255) - fullness) << U64(56) | contents >> U64(8))[: most + together]
        if together == 2:
            one, two = np.triu_indices(len(fullest), 1)
            fullest = fullest[one] * U64(3) + fullest[two]
        out.append(mix(fullest) << U64(BAND_BITS) | U64(tag))
    return np.concatenate(out)


def _set_key(items: np.ndarray) -> tuple[int, int]:
    """A 128-bit hash of a set."""
    return int(mix(items + U64(7)).sum()), int(mix(items ^ U64(0xA5A5A5A5A5A5A5A5)).sum())


def parity_sketch(items: np.ndarray) -> bytes:
    """Whether an odd number of elements falls on each of two to four times as many bits as there are elements.

    An element that only one of two sets holds turns one bit, so sketches differ in no more bits than
    their sets in elements. Half of a sketch combined with the other half is the sketch of half the length.
    """
    bits = min(SKETCH_BITS, max(64, 1 << (2 * len(items)).bit_length()))
    odd = np.bincount((items & U64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def sketch_table(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of equal length: the longer ones are folded to the shortest."""
    width = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, U64).reshape(-1, width // 8), axis=0) for s in sketches])


def _describe(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Size, hash and sketch of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, sketches = [], []
            for items in shingle_sets(batch.column(1), words):
                sets.append((len(items), *_set_key(items)))
                sketches.append(parity_sketch(items))
            sizes, one, two = np.array(sets, U64).reshape(-1, 3).T.copy().view(np.int64)
            columns = [batch.column(0), pa.array(sizes), pa.array(one), pa.array(two), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "n_shingles", "key_a", "key_b", "sketch"])

    return run


def _sign(words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each signature; a set that repeats within a batch gives its signatures once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = size_bands(percent)
        for batch in batches:
            seen, nodes, signs = set(), [], []
            for node, items in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), words), strict=True):
                key = _set_key(items)
                if node is None or not len(items) or key in seen:
                    continue
                seen.add(key)
                signs.append(set_signatures(items, bands, percent))
                nodes.append(np.full(len(signs[-1]), node))
                if len(signs) == SIGNED_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(signs).view(np.int64))], ["node", "signature"])
                    nodes, signs = [], []
            if signs:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(signs).view(np.int64))], ["node", "signature"])

    return run


def _likely_links(percent: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Pairs of one block whose sketches allow a link, as far as they join two still separate groups."""

    def run(_: tuple, block: pa.Table) -> pa.Table:
        nodes, sizes = block.column("node").to_numpy(), block.column("size").to_numpy()
        sketches = sketch_table(block.column("sketch").to_pylist())
        group = np.arange(len(nodes))
        found = []
        for i in range(1, len(nodes)):
            apart = np.bitwise_count(sketches[:i] ^ sketches[i]).sum(1, dtype=np.int64)
            near = np.flatnonzero(apart * (100 + percent) <= (sizes[:i] + sizes[i]) * (100 - percent))
            if len(near):
                joined, at = np.unique(group[near], return_index=True)
                found += [(nodes[i], nodes[j]) for j in near[at]]
                group[i] = joined[0]
                if len(joined) > 1:
                    group[:i][np.isin(group[:i], joined)] = joined[0]
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"node": ends[:, 0], "other": ends[:, 1]})

    return run


def _placed(chains: DataFrame, weight: str, most: int) -> DataFrame:
    """Chained sets (node, component) with the number of blocks of their component, and their own block."""
    blocks = chains.groupBy("component").agg(F.ceil(F.sum(weight) / most).alias("blocks"))
    return chains.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))


def _block_pairs(placed: DataFrame) -> DataFrame:
    """Each row once for every pair of blocks that its own block is part of."""
    return (
        placed.withColumn("beside", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("one", F.least("own", "beside"))
        .withColumn("two", F.greatest("own", "beside"))
        .drop("own", "beside", "blocks")
    )


def _links(words: int, percent: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Verified links of one block that join two still separate groups: at most one fewer than its sets."""

    def run(_: tuple, block: pa.Table) -> pa.Table:
        nodes = block.column("node").to_numpy()
        sets = [s for chunk in block.column("text").chunks for s in shingle_sets(chunk, words)]
        sizes = np.array([len(s) for s in sets])
        sketches = np.zeros((len(sets), _SKETCH_WORDS), U64)
        for sketch, items in zip(sketches, sets, strict=True):
            np.bitwise_xor.at(sketch, (items >> U64(6)) % U64(_SKETCH_WORDS), U64(1) << (items & U64(63)))
        group = np.arange(len(sets))
        found = []
        for i in range(1, len(sets)):
            total = sizes[:i] + sizes[i]
            apart = np.bitwise_count(sketches[:i] ^ sketches[i]).sum(1)  # each differing element turns one bit at most
            near = np.flatnonzero((apart * (100 + percent) <= total * (100 - percent)) & (group[:i] != group[i]))
            for j in near:
                if group[j] == group[i]:
                    continue
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if shared and 100 * shared >= percent * (total[j] - shared):
                    found.append((nodes[i], nodes[j]))
                    group[group == group[i]] = group[j]
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"node": ends[:, 0], "other": ends[:, 1]})

    return run


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents chained by links of at least percent similarity.

    Reads doc_id and text; other columns are ignored. Words are runs without ASCII white space, A-Z
    lower-cased; a text with fewer words than a shingle is one shingle. A text without words, or a null
    text, has no shingles and no links. component_id is the smallest doc_id reachable, so groups do
    not depend on row order. Rows come back as often as they stand in the input; rows that repeat an
    id count as one node. A null id stays unlinked, with a null component_id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    described = saved(texts.mapInArrow(_describe(words), "node long, n_shingles long, key_a long, key_b long, sketch binary"))
    same = ["n_shingles", "key_a", "key_b"]
    sets = described.where("node is not null and n_shingles > 0")
    first = sets.groupBy(*same).agg(F.min("node").alias("first"))
    copies = saved(sets.select("node", *same).distinct().join(first, same).select("node", "first"))

    # of equal sets one is signed; the others may be among them only where the filter takes their ids for it
    alone, _ = split_by_keys(texts, first.select(F.col("first").alias("node")), "node")
    by_sign = Window.partitionBy("signature").orderBy("node")
    pairs = (
        alone.mapInArrow(_sign(words, percent), "node long, signature long")
        .select("node", F.lag("node").over(by_sign).alias("other"), F.col("signature").bitwiseAND((1 << BAND_BITS) - 1).alias("band"))
        .where("other is not null and node != other")
        .distinct()
    )
    left = copies.select("node", F.col("first").alias("a"))
    right = copies.select(F.col("node").alias("other"), F.col("first").alias("b"))
    ends = pairs.join(left, "node").join(right, "other")
    # sets are chained within a band only: through all sizes, chance meetings would chain a large corpus into one
    chains = components(ends.select(F.struct("band", F.col("a").alias("id")).alias("node"), F.struct("band", F.col("b").alias("id")).alias("other")))
    chains = chains.select(F.col("node.id").alias("node"), F.xxhash64("component").alias("component"))

    sketched = sets.select("node", F.col("n_shingles").alias("size"), "sketch").join(chains, "node").withColumn("weight", F.col("size") + SET_WEIGHT)
    compared = _block_pairs(_placed(sketched, "weight", BLOCK_SKETCHED)).groupBy("component", "one", "two")
    likely = components(compared.applyInArrow(_likely_links(percent), "node long, other long"))

    sizes = sets.groupBy("node").agg(F.max("n_shingles").alias("size"))
    placed = saved(_placed(likely.join(sizes, "node"), "size", BLOCK_SHINGLES).drop("size"))
    together, _ = split_by_keys(texts, placed, "node")
    split = _block_pairs(together.join(placed, "node"))
    links = split.groupBy("component", "one", "two").applyInArrow(_links(words, percent), "node long, other long")
    groups = components(links.unionByName(copies.select("node", F.col("first").alias("other"))))
    return described.join(groups, "node", "left").select(
        F.col("node").alias("doc_id"), "n_shingles", F.coalesce("component", "node").alias("component_id")
    )
