"""Quality verdicts from rules that vote or abstain, weighed by how far they agree with one another.

Each rule reads one measure of the text and says good, bad or nothing. Expectation-maximisation
estimates from the votes alone how often each rule is right, and every document gets the posterior
probability of being good. Everything per document is a DataFrame expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import saved

SYMBOLS = "[#*$%&|<>]"
SHOUTING = "[A-Z!?]"
#: Least share of good documents that a rule with an opinion calls good.
PRECISION = 0.99

#: measure, good up to, bad from: between the two the rule abstains.
RULES: tuple[tuple[str, float, float], ...] = (
    ("symbols_per_word", 0.1, 0.3),
    ("repeated_words", 0.2, 0.4),
    ("repeated_lines", 0.2, 0.5),
    ("shouting", 0.25, 0.4),
    ("letters_per_word", 0.0, 0.5),
)


def text_measures(docs: DataFrame) -> DataFrame:
    """The columns of docs with the counts of each whole text that the rules read.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words are 0 for a null or empty text.
    Windows of three words are compared by 64-bit hashes: they are sorted with their positions, so
    a repeated one stands beside its like, and no step takes more than n log n for a text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", text.alias("text")).withColumn("w", F.filter(F.split("text", "[\\x20\\x09-\\x0D]+"), lambda w: w != ""))
    hashed = split.withColumn("h", F.when(F.size("w") >= 3, F.expr("transform(slice(w, 1, size(w) - 2), (x, i) -> xxhash64(x, w[i + 1], w[i + 2]))")))
    repeats = F.size(F.array_distinct("h")) < F.size("h")
    marked = hashed.withColumn("s", F.when(repeats, F.expr("sort_array(transform(h, (x, i) -> struct(x AS h, i AS i)))")))
    found = marked.withColumn("p", F.expr("sort_array(transform(filter(s, (x, k) -> x.h = get(s, k - 1).h OR x.h = get(s, k + 1).h), x -> x.i))"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    counted = found.withColumn("lines", lines).select(
        "doc_id",
        F.size("w").cast("long").alias("n_words"),
        F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.expr("aggregate(transform(p, (x, k) -> least(3, coalesce(get(p, k + 1) - x, 3))), 0L, (a, b) -> a + b)"), F.lit(0)).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.regexp_count("text", F.lit(SHOUTING)).cast("long").alias("n_shouting"),
    )
    return counted


def votes(measures: DataFrame) -> DataFrame:
    """Adds one column for each rule: 1 good, -1 bad, 0 no opinion. A text without words gets no votes."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    shares = {
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_words": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(4)),
        "shouting": F.col("n_shouting") / F.greatest(F.col("word_chars"), F.lit(1)),
        # how far the mean word length lies outside 3 to 12, in letters
        "letters_per_word": F.greatest(3 - F.col("word_chars") / words, F.col("word_chars") / words - 12, F.lit(0)),
    }
    return measures.withColumns(
        {name: F.when(F.col("n_words") == 0, 0).when(shares[name] <= good, 1).when(shares[name] >= bad, -1).otherwise(0) for name, good, bad in RULES}
    )


def rule_accuracies(patterns: Sequence[tuple[tuple[int, ...], int]], steps: int = 50) -> tuple[float, list[tuple[float, float]]]:
    """The share of good documents and, for each rule, how often it is right on good and on bad ones.

    patterns lists each combination of votes with its number of documents: at most 3 to the number
    of rules, whatever the size of the corpus. A rule may miss most bad documents, but is held to be
    right on PRECISION of the good ones at least: kinds of bad text that exclude each other, such as
    tables and shouting, would else pass for two sorts of good text. Without votes the starting values
    stay.
    """
    share, right = 0.8, [(0.99, 0.3)] * (len(patterns[0][0]) if patterns else len(RULES))
    for _ in range(steps):
        weighed = [(votes, n, 1 / (1 + math.exp(-_log_odds(votes, share, right)))) for votes, n in patterns]
        total = sum(n for _, n, _ in weighed)
        if not total:
            break
        share = min(0.99, max(0.01, sum(n * p for _, n, p in weighed) / total))
        new = []
        for i in range(len(right)):
            good = sum(n * p for v, n, p in weighed if v[i]), sum(n * p for v, n, p in weighed if v[i] > 0)
            bad = sum(n * (1 - p) for v, n, p in weighed if v[i]), sum(n * (1 - p) for v, n, p in weighed if v[i] < 0)
            # one imagined vote of each kind keeps a rule that never speaks usable
            new.append((min(0.999, max(PRECISION, (good[1] + 1) / (good[0] + 2))), min(0.99, max(0.01, (bad[1] + 1) / (bad[0] + 2)))))
        right = new
    return share, right


def _log_odds(votes: tuple[int, ...], share: float, right: list[tuple[float, float]]) -> float:
    odds = math.log(share / (1 - share))
    for vote, (good, bad) in zip(votes, right, strict=True):
        odds += math.log(good / (1 - bad)) if vote > 0 else math.log((1 - good) / bad) if vote < 0 else 0
    return odds


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """One row per document with its counts, base_failed, the posterior quality and kept.

    base_failed marks texts of fewer than least_words words, or with more than most_repeated percent of
    them in repeated three-word windows. Other documents are kept if their posterior is at least 0.5.
    Reads doc_id and text only. Null and empty texts count as zero words and fail; repeated rows and
    null ids are judged like any other row; an empty table gives no rows.
    """
    voted = saved(votes(text_measures(docs)))
    rules = [name for name, _, _ in RULES]
    counts = voted.where(F.col("n_words") >= least_words).groupBy(*rules).count().collect()
    share, right = rule_accuracies([(tuple(r[:-1]), r[-1]) for r in sorted(counts)])
    odds = F.lit(math.log(share / (1 - share)))
    for name, (good, bad) in zip(rules, right, strict=True):
        odds += F.when(F.col(name) > 0, math.log(good / (1 - bad))).when(F.col(name) < 0, math.log((1 - good) / bad)).otherwise(0.0)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = voted.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"), "quality", *rules,
    )
