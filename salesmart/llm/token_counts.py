"""Token counts of whole texts without shuffling their words.

A tokenizer splits at white space first, so a text has as many tokens as its words have together.
The token counts of frequent words go to every task in a small table; each worker encodes a
word that is not in the table once and remembers it.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text_arrays import column_bytes, hash_words, slices, word_bounds


#: Start of a sampled text that frequent words are taken from; the whole of every text is counted.
SAMPLED_CHARACTERS = 10_000
_WORD = re.compile("[^\\x20\\x09-\\x0D]+")


def _word_hashes(words: list[str]) -> np.ndarray:
    data, offsets = column_bytes(pa.array(words, pa.string()))
    return hash_words(data, offsets[:-1], offsets[1:], fold_case=False)


def _lengths(tokenizer, words: list[str]) -> list[int]:
    return [len(x) for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def _counter(definition, table, remembered: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.value)
        hashes, lengths = table.value
        cache: dict[int, int] = {}
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            tokens = np.zeros(len(batch), np.int64)
            for row, stop in slices(offsets):
                part = data[offsets[row] : offsets[stop]]
                starts, ends, first = word_bounds(part, offsets[row : stop + 1] - offsets[row])
                words, example, which = np.unique(hash_words(part, starts, ends, fold_case=False), return_index=True, return_inverse=True)
                at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
                counts = np.where(hashes[at] == words, lengths[at], -1)
                rare = np.flatnonzero(counts < 0)
                found = [cache.get(w, -1) for w in words[rare].tolist()]
                new = [i for i, n in zip(rare.tolist(), found, strict=True) if n < 0]
                counts[rare] = found
                if new:
                    encoded = _lengths(tokenizer, [part[starts[i] : ends[i]].tobytes().decode("utf-8", "replace") for i in example[new]])
                    counts[new] = encoded
                    if len(cache) + len(new) > remembered:
                        cache.clear()
                    cache.update(zip(words[new].tolist(), encoded, strict=True))
                sums = np.concatenate([[0], np.cumsum(counts[which])])
                tokens[row:stop] = sums[first[1:]] - sums[first[:-1]]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(offsets)), pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, frequent: int = 1 << 15, sampled: int = 2000, remembered: int = 1 << 20) -> DataFrame:
    """(doc_id, n_bytes, n_tokens): UTF-8 bytes and tokens of each whole text, without added special tokens.

    tokenizer_file is a definition for the tokenizers library that splits at white space; it is read
    here and sent to the tasks. The table holds the `frequent` commonest words of the first `sampled` documents,
    and each worker remembers up to `remembered` others. These three change only the speed. Null texts
    count as empty; every input row gives one row, and only doc_id and text are read.
    """
    from tokenizers import Tokenizer

    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.where("text is not null").select(F.left("text", F.lit(SAMPLED_CHARACTERS)).alias("text")).head(sampled)
    found = Counter(word for r in texts for word in _WORD.findall(r.text))
    common = sorted(found, key=lambda word: (-found[word], word))[:frequent] or ["a"]
    tokenizer = Tokenizer.from_str(definition)
    lengths = np.array(_lengths(tokenizer, common))
    if len(tokenizer.encode(" \n".join(common), add_special_tokens=False)) != lengths.sum():
        raise ValueError("the tokenizer does not split texts at white space, so words cannot be counted one by one")
    hashes, at = np.unique(_word_hashes(common), return_index=True)
    lengths = lengths[at]
    share = docs.sparkSession.sparkContext.broadcast
    return docs.select(F.col("doc_id"), "text").mapInArrow(_counter(share(definition), share((hashes, lengths)), remembered), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
