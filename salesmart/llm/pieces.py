"""SentencePiece encoding and decoding of whole texts, for models of merge type with byte fallback.

Such a model joins neighbouring pieces, the best-ranked first, until nothing can be joined. The result is found here
without queues: from the left, the longest piece that fits is taken if it is compatible with the piece before it. Two pieces
are compatible if undoing their merges, latest first, shows no earlier merge across the boundary between them. Where nothing
fits, the last piece is taken back for a shorter one, and a bit field remembers the positions that lead nowhere.

No piece reaches across the start of a word, so words are encoded one by one, and workers remember them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text_arrays import column_bytes, hash_words, slices

SPACE = "▁"
#: Text bytes encoded at once.
TEXT_BYTES = 1 << 20
#: Words that a worker remembers, and their longest length in bytes.
REMEMBERED = 1 << 18
REMEMBERED_BYTES = 64


class _Remembered(dict):
    def __init__(self, pieces: MergePieces):
        self.pieces = pieces

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        answer = self[pair] = not pair[0] or self.pieces.compatible(*pair)
        return answer


class MergePieces:
    """The pieces of a model with their ranks, and how each was merged."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules, kinds = proto.normalizer_spec, proto.SentencePiece
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback or rules.precompiled_charsmap:
            raise ValueError("the model must be of merge type, with byte fallback and without text normalisation")
        if not (rules.add_dummy_prefix and rules.escape_whitespaces) or rules.remove_extra_whitespaces:
            raise ValueError("the model must put a space before each text and keep all spaces")
        normal = [(p.score, i, p.piece) for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL]
        self.ids = {piece: i for _, i, piece in normal}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.begin, self.end = (next(i for i, p in enumerate(proto.pieces) if p.piece == name) for name in ("<s>", "</s>"))
        self.decoded = [b""] * len(proto.pieces)
        for piece, i in self.ids.items():
            self.decoded[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.byte_ids.items():
            self.decoded[i] = bytes([byte])

        spaces = [(score, piece) for score, _, piece in normal if SPACE in piece[1:]]
        merged = sorted((-score, piece) for score, _, piece in normal if len(piece) > 1 and SPACE not in piece[1:])
        if any(piece.strip(SPACE) for _, piece in spaces) or (spaces and merged and max(spaces)[0] >= -merged[-1][0]) or any(a[0] == b[0] for a, b in pairwise(merged)):
            raise ValueError("pieces must have ranks of their own, and spaces may only be joined to each other, last of all")
        self.space_runs = {len(piece) for _, piece in spaces} | {1}
        self.rank = {piece: rank for rank, (_, piece) in enumerate(merged)}
        self.halves: dict[str, tuple[str, str]] = {}
        for rank, (_, piece) in enumerate(merged):
            for i in range(1, len(piece)):
                left, right = piece[:i], piece[i:]
                if all(len(x) == 1 or x in self.halves for x in (left, right)) and self.compatible(left, right, rank):
                    self.halves[piece] = left, right
                    break

    def compatible(self, left: str, right: str, before: float = inf) -> bool:
        """Whether no merge ranked ahead of `before` joins the two pieces, or parts of them, across their boundary."""
        while True:
            if self.rank.get(left + right, inf) < before:
                return False
            one, two = (self.rank[x] if len(x) > 1 else -1 for x in (left, right))
            if one < 0 and two < 0:
                return True
            if one > two:
                before, left = one, self.halves[left][1]
            else:  # of equal merges the left one goes first, so one across the boundary would precede this
                before, right = two + 1, self.halves[right][0]

    @cached_property
    def fits(self) -> dict[tuple[str, str], bool]:
        """Answers of compatible() that were given before; every piece fits at the start."""
        return _Remembered(self)

    @cached_property
    def words(self) -> dict[int, bytes]:
        """Ids of the words that this worker met before, in this task or an earlier one."""
        return {}

    @cached_property
    def finder(self):
        """An Aho-Corasick automaton of all pieces that merges can make."""
        import ahocorasick

        found = ahocorasick.Automaton()
        for piece in self.halves:
            found.add_word(piece, len(piece))
        if self.halves:
            found.make_automaton()
        return found

    def split(self, word: str) -> list[str]:
        """The pieces of a text without neighbouring spaces."""
        if len(word) < 2 or word in self.halves:
            return [word] if word else []
        lengths = [1] * len(word)  # of the longest piece from each position
        for last, length in self.finder.iter(word) if self.halves else ():
            if length > lengths[last - length + 1]:
                lengths[last - length + 1] = length
        alive, taken, at = bytearray(b"\1") * (len(word) + 1), [""], 0
        length = lengths[0]
        while at < len(word):
            piece = word[at : at + length]
            if alive[at + length] and self.fits[taken[-1], piece]:
                taken.append(piece)
                at += length
                length = lengths[at] if at < len(word) else 0
                continue
            while length == 1:  # nothing fits here: take the last piece back
                alive[at] = 0
                length = len(taken.pop())
                at -= length
            length -= 1
            while length > 1 and word[at : at + length] not in self.halves:
                length -= 1
        return taken[1:]

    def encode_word(self, text: str) -> list[int]:
        """Ids of a text that has spaces at its start only."""
        word = text.lstrip(SPACE)
        spaces = len(text) - len(word)
        pieces = self.split(SPACE * (spaces > 0) + word)
        if spaces and pieces[0] == SPACE:
            pieces.pop(0)
        elif spaces:
            spaces -= 1
        out = []
        while spaces:
            run = max(n for n in self.space_runs if n <= spaces)
            out.append(self.ids[SPACE * run])
            spaces -= run
        for piece in pieces:
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out += [self.byte_ids[b] for b in piece.encode()]
        return out


def _gather(values: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen stretches of values one after the other, and where each starts."""
    size = offsets[which + 1] - offsets[which]
    at = np.concatenate([[0], np.cumsum(size)])
    return values[np.arange(at[-1]) + np.repeat(offsets[which] - at[:-1], size)], at


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    if offsets[-1] < 2**31:
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])
    raise ValueError("a batch of texts takes more than 2 GB; lower spark.sql.execution.arrow.maxRecordsPerBatch")


def _encoder(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: MergePieces = shared.value
        cache = pieces.words

        def encoded(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> list[bytes]:
            found = []
            for start, end, key in zip(starts.tolist(), ends.tolist(), keys.tolist(), strict=True):
                ids = cache.get(key)
                if ids is None:
                    ids = np.array(pieces.encode_word(data[start:end].tobytes().decode("utf-8", "replace").replace(" ", SPACE)), "<u4").tobytes()
                    if end - start <= REMEMBERED_BYTES:
                        if len(cache) >= REMEMBERED:
                            cache.clear()
                        cache[key] = ids
                found.append(ids)
            return found

        for batch in batches:
            text = pc.replace_substring(pc.fill_null(batch.column(1), ""), SPACE, " ")
            data, offsets = column_bytes(pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(" ", text, "")))
            del text
            for row, stop in slices(offsets, TEXT_BYTES):
                part, at = data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
                space, line = part == 0x20, part == 0x0A
                first = space & ~np.append(False, space[:-1]) | np.append(False, line[:-1]) | line
                first[at[:-1][at[:-1] < at[1:]]] = True
                starts = np.flatnonzero(first)
                ends = np.append(starts[1:], len(part))[: len(starts)]
                keys, example, which = np.unique(hash_words(part, starts, ends, fold_case=False), return_index=True, return_inverse=True) if len(starts) else (starts,) * 3
                ids = [np.array([pieces.begin, pieces.end], "<u4").tobytes(), *encoded(part, starts[example], ends[example], keys)]
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])]) // 4
                # every row is the begin id, its words and the end id
                words = np.searchsorted(starts, at)
                flat = np.concatenate([np.frombuffer(b"".join(ids), "<u4")])
                inner, inner_at = _gather(flat, bounds, which + 1)
                row_at = inner_at[words] + 2 * np.arange(len(words))
                out = np.full(row_at[-1], pieces.end, "<u4")
                out[row_at[:-1]] = pieces.begin
                held = np.diff(inner_at[words])
                out[np.arange(len(inner)) + np.repeat(2 * np.arange(len(held)) + 1, held)] = inner
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:stop], pa.array(np.diff(row_at)), _binary(out.view(np.uint8), row_at * 4)], ["doc_id", "n_tokens", "ids"])

    return run


def _decoder(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded = shared.value
        table, bounds = np.frombuffer(b"".join(decoded), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in decoded])])
        for batch in batches:
            ids, offsets = column_bytes(batch.column(batch.num_columns - 1))
            for row, stop in slices(offsets, TEXT_BYTES):
                which = ids[offsets[row] : offsets[stop]].copy().view("<u4").astype(np.int64)
                text, at = _gather(table, bounds, which)
                row_at = at[(offsets[row : stop + 1] - offsets[row]) // 4]
                starts = row_at[:-1][(row_at[:-1] < row_at[1:])]
                keep = np.ones(len(text), bool)
                keep[starts[text[starts] == 0x20]] = False  # the space that encoding puts before each text
                row_at = np.concatenate([[0], np.cumsum(keep)])[row_at]
                columns = [c[row:stop] for c in batch.columns]
                yield pa.RecordBatch.from_arrays([*columns, _binary(text[keep], row_at)], [*batch.schema.names, "decoded"])

    return run


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids): the piece ids of each whole text with begin and end ids, as little-endian 32-bit numbers.

    model_file is a SentencePiece model; it is read here and sent to the tasks. Null texts count as empty and
    have the two outer ids only. Every row gives one row, repeated and null ids included; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(MergePieces(Path(model_file).read_bytes()))
    return docs.select("doc_id", "text").mapInArrow(_encoder(shared), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds decoded, the text of the ids: what encode_pieces was given, except that U+2581 comes back as a space.

    encoded has doc_id, n_tokens and ids as encode_pieces gives them. A null or empty ids gives an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(MergePieces(Path(model_file).read_bytes()).decoded)
    columns = encoded.select("doc_id", "n_tokens", "ids")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns.schema.fields)
    return columns.mapInArrow(_decoder(shared), f"{schema}, decoded binary").withColumn("decoded", F.col("decoded").cast("string"))
