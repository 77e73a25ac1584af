"""Spelling variants: words that differ by one character, and the form that most texts use.

Every word is marked with a terminator and written out in all its rotations. The character to skip is moved to the
end of a rotation, so words that differ in it share all before it: the prefix is the key of a group. A word with
one character less is itself that prefix in one of its own rotations. Sorted by key, neighbours so
stand together. A group has one word for each character of the alphabet at most, and one shorter
word, and each of its members takes its neighbours' number and the best of them from the sorted group; pairs are never written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import saved

#: Marks the end of a word in its rotations. It sorts before all letters.
END = "$"
LETTERS = "[^A-Za-z\\u00C0-\\u00FF]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, slips: int | None = None) -> DataFrame:
    """(word, n): runs of Latin letters in all texts, A-Z lower-cased, and how often they occur.

    slips = 97 leaves one letter out of about every 97th occurrence, chosen by a checksum of doc_id and word.
    It stands in for typing errors where texts hold none.
    """
    runs = docs.select("doc_id", F.explode(F.split(F.translate("text", CAPITALS, CAPITALS.lower()), LETTERS)).alias("word")).where("word != ''")
    if slips:
        mark = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "word").cast("binary"))
        at = (mark % F.length("word")).cast("int")
        cut = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        runs = runs.select(F.when(mark % slips == 0, cut).otherwise(F.col("word")).alias("word"))
    return runs.groupBy("word").agg(F.count("*").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """(key, word, n, whole, drops) of all rotations that can meet a neighbour's.

    whole marks the complete rotation of a word. The others lack their last character, and drops is true where
    leaving it out gives the shorter word first: of equal characters in a row, only the first counts.
    """
    size, at = F.length("word"), F.col("at")
    placed = words.select("word", "n", F.explode(F.sequence(F.lit(0), size)).alias("at"))
    head, tail = F.substring("word", F.lit(1), at), F.substring("word", at + 1, size)
    skipped = F.substring("word", at + 2, size)
    same = (at > 0) & (F.substring("word", at, F.lit(1)) == F.substring("word", at + 1, F.lit(1)))
    rows = F.array(
        F.struct(F.concat(tail, F.lit(END), head).alias("key"), F.lit(True).alias("whole"), F.lit(False).alias("drops")),
        F.struct(F.when(at < size, F.concat(skipped, F.lit(END), head)).alias("key"), F.lit(False).alias("whole"), (~same).alias("drops")),
    )
    return placed.select("word", "n", F.inline(rows)).where("key is not null")


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, near): how many words are one character away, and the one that occurs most as (-n, word)."""
    group = Window.partitionBy("key")
    best = group.orderBy("whole", F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rival = F.struct((-F.col("n")).alias("less"), "word")
    part = rotations(words)
    replaced = F.when(~F.col("whole"), rival)
    dropped = F.when(F.col("drops"), rival)
    seen = part.select(
        "word", "n", "whole", "drops", rival.alias("me"),
        F.count_if(~F.col("whole")).over(group).alias("n_replaced"), F.count_if("drops").over(group).alias("n_dropped"),
        F.nth_value(replaced, 1).over(best).alias("one"), F.nth_value(replaced, 2).over(best).alias("two"),
        F.min(dropped).over(group).alias("longer"), F.min(F.when(F.col("whole"), rival)).over(group).alias("shorter"),
    ).where("n_replaced > 1 or (n_replaced > 0 and shorter is not null)")
    other = F.when(F.col("one") == F.col("me"), F.col("two")).otherwise(F.col("one"))
    shorter = F.when(F.col("drops"), F.col("shorter"))
    near = F.when(F.col("whole"), F.col("longer")).otherwise(F.least(other, shorter))
    count = F.when(F.col("whole"), F.col("n_dropped")).otherwise(F.col("n_replaced") - 1 + shorter.isNotNull().cast("int"))
    return seen.groupBy("word").agg(F.sum(count).alias("n_near"), F.min(near).alias("near")).where("n_near > 0")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's forms lead in the end. Every pass doubles the steps taken."""
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_spellings(counts: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n): each word with the more usual spelling that it may stand for.

    counts has word and n, one row for each word. Words of `shortest` characters or more that occur `least` times or more take part.
    Two are near if one inserted, deleted or replaced character turns one into the other. form is the near
    word that occurs most, the first in code-point order among equals, if it occurs `times` as often as the word or more;
    otherwise null. root follows the forms to the last one, and is the word itself without a form. An empty table gives no rows.
    """
    words = saved(counts.where((F.length("word") >= shortest) & (F.col("n") >= least)).select("word", "n"))
    near = neighbours(words)
    good = -F.col("near.less") >= times * F.col("n")
    found = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(good, F.col("near.word")).alias("form"), F.when(good, -F.col("near.less")).alias("form_n"),
    ))
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
