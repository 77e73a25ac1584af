"""Toxicity scores: boosted trees over a few dense measures of each text, calibrated to probabilities.

The lexicon of insults is learned from the labelled texts, as word beginnings, since insults inflect.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.samples import hash_sample
from salesmart.llm.storage import saved

#: Labelled rows that lexicon and trees are fitted on.
SAMPLE = 20_000
#: Most entries of the lexicon, and the least evidence for one, as a log-likelihood ratio.
LEXICON = 4_000
EVIDENCE = 25.0
#: Lengths of the word beginnings that may enter the lexicon; whole words may too.
STEMS = (4, 5, 6, 7, 8)
#: Words for the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours you're u du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú usted ustedes vosotros tus".split())
#: Digits and signs that stand in for letters; marks around words are blanked.
_PLAIN = str.maketrans(dict(zip("013457@$", "oieastas", strict=True)) | dict.fromkeys("\".,;:!?()[]{}«»„“”¡¿*#%&|", " "))
HEAD = min(STEMS)
NEAR = 4
MEASURES = ("insults", "insult_share", "near_reader", "capitals", "marks", "disguised", "words")
_DISGUISED = re.compile(r"[^\W\d_][\d@$*]+[^\W\d_]")


def plain_words(text: str) -> list[str]:
    """Lower-case words without marks, disguised letters restored."""
    return text.lower().translate(_PLAIN).split()


def entries(word: str) -> list[str]:
    """The lexicon entries that match a word: its beginnings, marked by a hyphen, and itself."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)]


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            found = list({e for w in set(plain_words(text or "")) for e in entries(w)})
            yield pa.RecordBatch.from_arrays([pa.array([toxic] * len(found), pa.int32()), pa.array(found, pa.string())], ["toxic", "term"])


def learn_lexicon(labelled: DataFrame) -> frozenset[str]:
    """Word beginnings and words that stand in toxic texts far more often than chance."""
    totals = labelled.agg(F.sum("toxic"), F.count("*")).first()
    if not totals[0] or totals[0] == totals[1]:
        return frozenset()
    base = totals[0] / totals[1]
    rate = (F.col("bad") + 0.01) / (F.col("n") + 0.02)
    ratio = 2 * (F.col("bad") * F.log(rate / base) + (F.col("n") - F.col("bad")) * F.log((1 - rate) / (1 - base)))
    counts = labelled.select("toxic", "text").mapInArrow(_terms, "toxic int, term string").groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    kept = counts.withColumn("evidence", ratio).where((F.col("evidence") >= EVIDENCE) & (rate >= 0.9))
    return frozenset(r.term for r in kept.orderBy(F.desc("evidence"), "term").limit(LEXICON).collect())


def measure(text: str, lexicon: frozenset[str], heads: frozenset[str]) -> tuple[float, ...]:
    """The MEASURES of one text: counts as they are, the others per word or per character.

    heads holds the first HEAD letters of all lexicon entries, which rule most words out at once.
    """
    words = plain_words(text)
    if not words:
        return (0.0,) * len(MEASURES)
    hit = {w for w in set(words) if w[:HEAD] in heads and not lexicon.isdisjoint(entries(w))}
    at = [i for i, w in enumerate(words) if w in hit] if hit else []
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in at)
    n, size = len(words), len(text)
    capitals = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    disguised = sum(1 for _ in _DISGUISED.finditer(text))
    return (float(len(at)), len(at) / n, near / n, capitals / size, (text.count("!") + text.count("?")) / n, disguised / n, float(n))


def _measured(lexicon: frozenset[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    heads = frozenset(entry.rstrip("-")[:HEAD] for entry in lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(t.as_py() or "", lexicon, heads) for t in batch.column(1)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(MEASURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.float64()) for c in columns)], ["doc_id", *MEASURES])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, score): for each row of docs, the probability that its whole text is toxic.

    labels has doc_id and toxic, 0 or 1; rows with a null are left out. At most `sample` of them, picked
    by a hash of the id, are learned from: three quarters grow the trees, the others calibrate them. The lexicon
    keeps its LEXICON entries with the most evidence. Repeated ids are scored once for each row.
    Only doc_id and text of docs are read. Null texts count as empty. If the labels are all alike, every
    score is their value, or 0 without labels.
    """
    known = saved(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().dropDuplicates(["doc_id"]))
    # the sample bounds what is broadcast, and texts stay where they are
    labelled = saved(docs.select("doc_id", "text").join(F.broadcast(hash_sample(known, sample, "doc_id")), "doc_id"))
    lexicon = learn_lexicon(labelled)
    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = ", ".join(f"{m} double" for m in MEASURES)
    vectors = VectorAssembler(inputCols=list(MEASURES), outputCol="features")
    known_rows = saved(vectors.transform(labelled.select("doc_id", "text").mapInArrow(_measured(lexicon), f"doc_id {kind}, {shape}")).join(labelled.select("doc_id", "toxic").distinct(), "doc_id"))
    part = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4))
    kinds = [r.toxic for r in known_rows.where(part > 0).select("toxic").distinct().collect()]
    if len(kinds) < 2:
        return docs.select("doc_id", F.lit(float(kinds[0]) if kinds else 0.0).alias("score"))
    trees = GBTClassifier(featuresCol="features", labelCol="toxic", maxIter=10, maxDepth=3, stepSize=0.3, seed=1).fit(known_rows.where(part > 0))

    def margin(rows: DataFrame) -> DataFrame:
        return trees.transform(rows).withColumn("margin", vector_to_array("rawPrediction")[1])

    curve = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score").fit(margin(known_rows.where(part == 0)).select("margin", "toxic"))
    all_rows = vectors.transform(docs.select("doc_id", "text").mapInArrow(_measured(lexicon), f"doc_id {kind}, {shape}"))
    return curve.transform(margin(all_rows).select("doc_id", "margin")).select("doc_id", "score")
