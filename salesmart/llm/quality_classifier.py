"""Quality scores from trusted good texts and unlabelled ones alone.

Bad texts are too varied to label, so the classifier learns from positive and unlabelled examples. It
minimises the non-negative unbiased risk: unlabelled texts count as bad, and what the share of good
texts among them adds is taken off again with the positives, but never below zero. That share is
itself estimated from the two samples.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.samples import hash_sample
from salesmart.llm.storage import saved
from salesmart.llm.text_arrays import column_bytes, hash_runs, hash_words, slices, word_bounds

#: Rows of each sample that the classifier is fitted on.
SAMPLE = 20_000
#: Shares of the texts below the borders of each measure's bins; a value on a border lies below it.
CUTS = (*np.arange(1, 12) / 12, 0.95, 0.98, 0.995)
STEPS = 400


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _repeated(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Of the values of each row, how many repeat an earlier one."""
    return np.array([stop - start - len(np.unique(values[start:stop])) if stop > start else 0 for start, stop in zip(starts, stops, strict=True)])


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shares of symbols, capitals, marks and digits, word and line lengths, and repetition at several distances."""
    kinds = [np.isin(np.arange(256), np.frombuffer(x, np.uint8)) for x in (b"#$%&*|<>{}[]\\^~_=+@", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!?", b".,;:", b"0123456789", b"\n")]
    for batch in batches:
        data, offsets = column_bytes(batch.column(1))
        rows = []
        for row, stop in slices(offsets):
            part, at = data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
            starts, ends, first = word_bounds(part, at)
            words = hash_words(part, starts, ends, fold_case=False)
            begin, end = first[:-1], first[1:]
            n, size = end - begin, np.diff(at)
            sums = [np.concatenate([[0], np.cumsum(kind[part], dtype=np.int64)]) for kind in kinds]
            counts = [s[at[1:]] - s[at[:-1]] for s in sums]
            same = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[: len(words) + 1]
            runs = hash_runs(words, 3)
            rows.append(
                np.column_stack(
                    [_share(c, size) for c in counts[:5]]
                    + [
                        _share(size, n),
                        _share(n, counts[5] + 1),
                        _share(_repeated(runs, begin, np.maximum(begin, end - 2)), n),
                        _share(_repeated(words, begin, end), np.sqrt(n) * np.maximum(1, np.sqrt(n))),
                        _share(same[end] - same[np.minimum(begin + 1, end)], n),
                        np.log1p(n),
                    ]
                )
            )
        table = np.concatenate(rows) if rows else np.zeros((0, 11))
        lists = pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1], pa.array(table.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "measures"])


def _binned(measures: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One column for each bin of each measure, and a constant."""
    bins = np.stack([np.searchsorted(e, m, "left") for e, m in zip(edges, measures.T, strict=True)], 1)
    return np.concatenate([(bins[:, :, None] == np.arange(len(CUTS) + 1)).reshape(len(measures), -1), np.ones((len(measures), 1))], 1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(good: np.ndarray, mixed: np.ndarray, prior: float | None) -> np.ndarray:
    """Weights of a logistic scorer under the non-negative risk, or with no prior, telling good from mixed."""
    weights, mean, square = np.zeros(good.shape[1]), 0.0, 0.0
    for step in range(1, STEPS + 1):
        p, u = _sigmoid(good @ weights), _sigmoid(mixed @ weights)
        if prior is None:
            slope = (p - 1) @ good / len(good) + u @ mixed / len(mixed)
        else:
            # sigmoid loss: far outliers pull no harder than doubtful texts
            of_good, of_mixed = (p * (1 - p)) @ good / len(good), (u * (1 - u)) @ mixed / len(mixed)
            # a negative risk of the bad class means overfitting, and is walked back
            slope = of_mixed - 2 * prior * of_good if u.mean() >= prior * p.mean() else prior * of_good - of_mixed
        slope = slope + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def good_share(good: np.ndarray, mixed: np.ndarray) -> float:
    """An estimate of the share of good texts in the mixed sample.

    Where only good texts lie, the mixed sample is thinner than the good one by just that share. The
    place is looked for among the highest scores of one half of the samples, and measured on the other.
    """
    weights = fit(good[::2], mixed[::2], None)
    p, u = np.sort(good[1::2] @ weights), np.sort(mixed[1::2] @ weights)
    cuts = p[: len(p) * 9 // 10 + 1]
    above_p = 1 - np.searchsorted(p, cuts) / len(p)
    above_u = 1 - np.searchsorted(u, cuts) / len(u)
    margin = np.sqrt(np.log(200) / 2 / len(u)) + np.sqrt(np.log(200) / 2 / len(p))
    best = np.argmin((above_u + margin) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.05, 0.98))


def _scorer(edges: np.ndarray, weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_sigmoid(_binned(measures, edges) @ weights).astype(float))], ["doc_id", "score"])

    return run


def score_quality(docs: DataFrame, trusted: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, score): for each row of docs, how likely its whole text is a good one, from 0 to 1.

    trusted lists the doc_id of known good documents. At most `sample` of them and as many other
    documents, picked by a hash, are fitted on; all are scored, repeated ids once for each row. Only doc_id and
    text are read. Null texts count as empty. Without trusted documents every score is 0.5.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = saved(docs.select("doc_id", "text").mapInArrow(_measures, f"doc_id {kind}, measures array<double>"))
    known = trusted.select("doc_id").distinct()

    def rows(picked: DataFrame) -> np.ndarray:
        return np.array([r.measures for r in hash_sample(picked, sample, "doc_id", "measures").collect()])

    good, mixed = rows(saved(measured.join(known, "doc_id", "semi"))), rows(measured)
    if len(good) < 2 or len(mixed) < 2:
        return measured.select("doc_id", F.lit(0.5).alias("score"))
    edges = np.quantile(mixed, CUTS, axis=0).T
    good, mixed = _binned(good, edges), _binned(mixed, edges)
    weights = fit(good, mixed, good_share(good, mixed))
    return measured.mapInArrow(_scorer(edges, weights), f"doc_id {kind}, score double")
