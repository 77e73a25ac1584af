"""Pieces, phrases and spellings against brute-force versions on small made-up texts."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesmart.llm.phrases import PhraseTrie, mine_phrases
from salesmart.llm.pieces import decode_pieces, encode_pieces
from salesmart.llm.spellings import count_words, group_spellings

rng = random.Random(8)
SCHEMA = "doc_id long, text string, lang string, key string, word string, n long"


def rows(texts, langs=("en",)):
    """Documents with columns that clash with names used inside."""
    return [(i, t, langs[i % len(langs)], "key", "word", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_pieces_equal_the_library(spark, empty):
    library = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = library.SentencePieceProcessor(model_file=model)
    texts = [None, "", " ", " the", "  é", "▁a", "a\n b\n\nc", "\0a", "한글 ab 🏳️‍🌈", "<s> x</s><0x41>", "tab\tx\r\n  y", "ab" * 3000, "a" * 700]
    texts += [" " * n + "q" + " " * (50 - n) for n in range(50)]
    texts += ["".join(rng.choices("etaoinshr  .,\né−字　", k=200)) for _ in range(40)]
    texts += [" ".join(own.id_to_piece(rng.randrange(300, 32000)) for _ in range(60)) for _ in range(40)]
    texts.append(" ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(600_000)))  # longer than one slice
    docs = spark.createDataFrame(rows([*texts, texts[3]]), SCHEMA)
    got = {r.doc_id: r for r in decode_pieces(encode_pieces(docs, model), model).collect()}
    for i, text in enumerate([*texts, texts[3]]):
        ids = own.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids and got[i].n_tokens == len(ids), text[:50]
        assert got[i].decoded == own.decode(ids)
    assert encode_pieces(empty, model).count() == 0


def plain_phrases(docs, least, most):
    """The phrases by plain counting."""
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in docs:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", low):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        scored = []
        for p, a in found.items():
            if len(p) == 1 or a < least or any(len(q) > len(p) and 100 * n >= 50 * a and p in (q[:2], q[1:]) for q, n in found.items() if n >= least):
                continue
            score, k = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_phrases_equal_a_plain_count(spark, empty):
    words = ["new", "York", "york", "City", "of", "the", "a", "é", "x-1", "in"]
    texts = [" ".join(rng.choices(words, weights=range(10, 0, -1), k=80)).replace("of", "of" + rng.choice([".", "\n", "", "\t "])) for _ in range(60)]
    texts += ["New York City", "new  york city!", "new\tyork city"] * 9 + [None, "", " .,", "one", "\n\n"]
    docs = rows(texts, ("en", None, "de"))
    made = spark.createDataFrame(docs, SCHEMA)
    for least, most in ((10, 2000), (3, 25)):
        assert sorted(map(tuple, mine_phrases(made, least, most).collect())) == plain_phrases(docs, least, most)
    assert mine_phrases(empty).count() == 0 and mine_phrases(made, least=10**6).count() == 0


def test_trie_counts_every_part():
    phrases = [[5, 9, 5], [5, 9], [9, 9, 2**63 + 1], [7, 5]]
    trie = PhraseTrie(phrases)
    keys = np.array(rng.choices([5, 9, 7, 2**63 + 1, 8], k=3000), np.uint64)
    leads = np.append(np.array(rng.choices([True, False], k=2999)), False)
    total = trie.count(keys, leads)
    for part, state in trie.state_of.items():
        n = sum(tuple(keys[i : i + len(part)].tolist()) == part and leads[i : i + len(part) - 1].all() for i in range(len(keys) - len(part) + 1))
        assert total[state] == n


def test_spellings_equal_a_comparison_of_all_words(spark, empty):
    base = ["".join(rng.choices("abcé", k=rng.randint(5, 7))) for _ in range(50)] + ["aabbcc", "abbcc", "aabcc", "aaabbcc", "ééééé", "éééééé"]
    texts = [" ".join(rng.choices(base, weights=[1 + 400 // (i + 1) for i in range(len(base))], k=300)) + " Über12Straße×÷ abc" for _ in range(60)] + [None, "", "12 34"]
    docs = rows(texts) + [(None, "Straße Straße", None, None, None, None)]
    made = spark.createDataFrame(docs, SCHEMA)
    counts = Counter()
    for i, text, *_ in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32((f"{i}:{run}" if i is not None else run).encode())
            at = h % len(run)
            counts[run if h % 97 else run[:at] + run[at + 1 :]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    shorter = {w: {w[:i] + w[i + 1 :] for i in range(len(w))} for w in words}
    near = lambda a, b: a in shorter[b] or b in shorter[a] or (len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1)
    expected, form = {}, {}
    for w, n in words.items():
        beside = sorted((-words[v], v) for v in words if v != w and near(v, w))
        form[w] = beside[0][1] if beside and -beside[0][0] >= 2 * n else None
        expected[w] = (n, len(beside), words.get(form[w]))
    got = {r.word: r for r in group_spellings(count_words(made, slips=97)).collect()}
    assert {w: (r.n, r.n_near, r.form_n) for w, r in got.items()} == expected and len(words) > 60
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        assert (got[w].form, got[w].root) == (form[w], root)
    assert group_spellings(count_words(empty)).count() == 0
