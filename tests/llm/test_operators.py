"""Each operator on small made-up rows, against brute-force versions where the result is exact."""

import itertools
import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.decontamination import benchmark_overlaps, seed_masks
from salesmart.llm.html_text import main_text
from salesmart.llm.ngram_join import parity_sketch, set_signatures, similar_documents, size_bands, sketch_table
from salesmart.llm.phrases import PhraseTrie, _in_reach
from salesmart.llm.quality_classifier import score_quality
from salesmart.llm.quality_votes import judge_quality
from salesmart.llm.repeated_bytes import common_prefixes, remove_repeats
from salesmart.llm.samples import hash_sample
from salesmart.llm.source_mix import mix_sources
from salesmart.llm.stages import keep_good_quality
from salesmart.llm.token_counts import count_tokens
from salesmart.llm.tool_calls import link_tool_calls
from salesmart.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, source string, node string"
rng = random.Random(4)
WORDS = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9))) for _ in range(3000)]


def prose(n: int) -> list[str]:
    return rng.choices(WORDS, k=n)


def edited(words: list[str], changes: int) -> list[str]:
    out = list(words)
    for i in rng.sample(range(len(out)), changes):
        out[i] = "changed" + str(rng.random())
    return out


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: copies, near copies, shared passages, repetition, and odd ones."""
    base, passage = prose(300), " ".join(prose(60))
    found = [" ".join(base)] * 3 + [" ".join(edited(base, n)) for n in (1, 3, 6, 9, 12, 30)]
    found += [" ".join(prose(80)) + " " + passage + "\n" + " ".join(prose(n)) for n in (5, 70, 200)]
    found += [None, "", " \n\t", "one", "One", "two words", "two  words", "x " * 400, "ab" * 300, "é" * 120, " ".join(prose(9000))]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", "clash") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents_match_all_pairs(docs, texts):
    for size, percent in ((4, 85), (5, 80)):
        sets = {}
        for i, text in texts.items():
            words = (text or "").lower().split()
            sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
        group = {i: i for i in sets}
        for _ in sets:
            for i in sets:
                for j in sets:
                    if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                        group[i] = min(group[i], group[j])
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, size, percent).collect()}
        assert got == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    bands = size_bands(percent)
    for size in [*range(1, 60), 200, 1000]:
        for _ in range(10):
            whole = rng.integers(0, 2**63, size, dtype=np.uint64)
            added = rng.integers(0, size * (100 - percent) // percent + 1)
            lost = (100 * size - percent * (size + added)) // 100
            other = np.append(whole[lost:], rng.integers(0, 2**63, added, dtype=np.uint64))
            assert np.intersect1d(set_signatures(np.sort(whole), bands, percent), set_signatures(np.sort(other), bands, percent)).size


def test_sketches_differ_in_no_more_bits_than_sets_in_elements():
    pool = np.random.default_rng(3).integers(0, 2**63, 4000, dtype=np.uint64)
    sets = [np.unique(pool[a:b]) for a, b in ((0, 0), (0, 1), (5, 300), (10, 310), (0, 1000), (100, 1500), (0, 4000))]
    table = sketch_table([parity_sketch(s) for s in sets])
    assert len({len(parity_sketch(s)) for s in sets}) > 3 and table.shape[1] == 1
    for one in (table, sketch_table([parity_sketch(s) for s in sets[2:4]])):
        of = sets if len(one) == len(sets) else sets[2:4]
        for i, a in enumerate(of):
            for j, b in enumerate(of):
                assert np.bitwise_count(one[i] ^ one[j]).sum() <= len(np.setxor1d(a, b))
    assert np.bitwise_count(np.bitwise_xor(*sketch_table([parity_sketch(sets[2]), parity_sketch(pool[1000:1300])]))).sum() > 200


def test_removed_bytes_match_a_scan_of_all_strings(docs, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        covered = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                covered[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(b for b, gone in zip(data, covered, strict=True) if not gone)
        expected[i] = (len(data), sum(covered), bytes(covered).replace(b"\0", b" ").split().__len__(), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeats(docs).collect()}
    assert got == expected


def test_repeated_rows_keep_their_text(spark):
    one, two, three = sorted(" ".join(prose(60)) for _ in range(3))
    shared = " ".join(prose(40))
    rows = [(1, one), (1, one), (2, two), (2, two + shared), (2, three + shared), (3, one + shared), (None, one), (None, one)]
    got = [(r.doc_id, r.n_bytes, r.kept.decode(errors="ignore")) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert Counter((i, n) for i, n, _ in got) == Counter((i, len(text.encode())) for i, text in rows[1:])
    assert {(1, one), (2, two), (2, three), (None, one)} <= {(i, kept) for i, _, kept in got}


def test_common_prefixes_group_equal_strings():
    text = np.frombuffer((b"abcdefg" * 40 + b"x" * 130 + b"abcdefg" * 20), np.uint8)
    order, group = common_prefixes(text, 100)
    whole = [(g, text[i : i + 100].tobytes()) for i, g in zip(order, group, strict=True) if i + 100 <= len(text)]
    assert len(set(whole)) == len({g for g, _ in whole}) == len({t for _, t in whole})


def test_quality_counts_match_a_plain_count(docs, texts):
    for row in judge_quality(docs).collect():
        text = texts[row.doc_id] or ""
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_rules_reject_each_kind_of_junk(spark):
    good = [" ".join(prose(120)) for _ in range(60)]
    bad = [" ".join(w + "###" for w in prose(100)) for _ in range(4)] + [" ".join(w.upper() + "!!" for w in prose(100)) for _ in range(4)]
    rows = judge_quality(spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(60))


def test_good_documents_with_clashing_ids_are_kept(spark):
    good = [" ".join(prose(120)) for _ in range(5)]
    rows = [(1, good[0]), (1, good[1]), (1, "too short"), (2, good[2]), (2, good[2]), (None, good[3]), (3, good[4])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = keep_good_quality(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted(good) and len({r.doc_id for r in kept}) == 5
    assert {r.doc_id for r in kept if r.text in (good[2], good[4])} == {2, 3} and None not in {r.doc_id for r in kept}


def test_mix_meets_its_targets(docs):
    rows = mix_sources(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs).collect()))
    taken, target, size = Counter(), {}, {}
    for r in rows:
        taken[r.source_size] += r.taken
        target[r.source_size], size[r.source_size] = r.target, r.source_size
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 5 and target[s] <= 2 * size[s] for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))


def test_benchmark_passages_are_found_with_replaced_words(spark):
    items = [prose(40), prose(20), prose(8)]
    held = [prose(50) + items[0] + prose(9), prose(10) + edited(items[0], 3), items[1], prose(3) + items[2] + prose(3), prose(300), [], items[0][:7] + prose(50)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(held)] + [(99, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(7, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs, benchmark).collect()} == {(0, 0), (1, 0), (2, 1), (3, 2)}


@pytest.mark.parametrize("length", range(1, 26))
def test_a_seed_survives_every_replacement(length):
    masks = seed_masks(min(length, 13), 13, 80)
    places = [{i + at for i in mask} for mask in masks for at in range(length - mask[-1])]
    assert len(masks) <= 4
    assert all(any(seen.isdisjoint(replaced) for seen in places) for replaced in itertools.combinations(range(length), length // 5))


def test_benchmark_overlaps_match_a_scan_of_all_alignments(spark):
    # made-up items of every length from one word on, each with as many words replaced as may be, and one more
    items = {n: [f"w{n}x{k}" for k in range(n)] for n in (*range(1, 27), 300)}
    held = [prose(4) + edited(items[n], min(n, n // 5 + more)) + prose(3) for n in items for more in (0, 0, 0, 1) for _ in range(4)]
    held += [prose(5) + [w if k % 4 < 3 else "new" for k, w in enumerate(items[15])], items[20][:11] + prose(9), items[20][:10] + prose(9)]
    expected = {}
    for doc, words in enumerate(held):
        for item, passage in items.items():
            if set(words).isdisjoint(passage):
                continue
            best = (0, 0, 0)
            for shift in range(1 - len(passage), len(words)):
                first = max(0, shift)
                same = [a == b for a, b in zip(words[first:], passage[first - shift :], strict=False)]
                sums = np.append(0, np.cumsum(same))
                for i in range(len(same)) if any(same) else ():
                    ends = np.arange(i + 1, len(sums))
                    good = ends[100 * (sums[ends] - sums[i]) >= 80 * (ends - i)]
                    if len(good):
                        best = max(best, (int(good[-1]) - i, int(sums[good[-1]] - sums[i]), -first - i))
            if best[0] >= min(13, len(passage)):
                expected[doc, item] = (-best[2], *best[:2])
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(held)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.at, r.n_words, r.n_agree) for r in benchmark_overlaps(docs, benchmark).collect()}
    assert got == expected and max(n for _, n, _ in got.values()) >= 300


def test_classifiers_tell_held_out_texts_apart(spark):
    rows = [(i, " ".join(prose(40)) if i % 4 else " ".join(w + "$$" for w in prose(40))) for i in range(2400)]
    docs = spark.createDataFrame([*rows, (2400, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_quality(docs, docs.where("doc_id % 4 > 0 and doc_id < 1200")).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 > 0) for i in range(1200, 2400)]) > 0.95 and len(scores) == 2401
    rude = [(i, " ".join(prose(40) + ["blighter"] * (i % 5 == 0) + prose(40)), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rude, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, docs.where("doc_id < 400").select("doc_id", "toxic")).collect()}
    assert np.mean([(scores[i] >= 0.7) == (i % 5 == 0) for i in range(400, 600)]) > 0.95


def test_token_counts_equal_the_tokenizer(spark, docs, texts, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    own = tokenizers.Tokenizer(tokenizers.models.BPE({c: i for i, c in enumerate("abcdefghijklmnopqrstuvwxyzé")}, []))
    own.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    own.save(str(tmp_path / "letters.json"))
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, str(tmp_path / "letters.json"), frequent=50, remembered=100).collect()}
    assert got == {i: len(own.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}


def test_token_counts_refuse_a_tokenizer_that_joins_words(spark, docs, empty, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    own = tokenizers.Tokenizer(tokenizers.models.WordLevel({"?": 0}, "?"))
    own.save(str(tmp_path / "whole.json"))
    with pytest.raises(ValueError, match="white space"):
        count_tokens(docs, str(tmp_path / "whole.json"))
    own.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    own.save(str(tmp_path / "words.json"))
    assert count_tokens(empty, str(tmp_path / "words.json")).count() == 0


def test_page_text_keeps_the_article_alone(spark):
    page = (
        "<html><head><title>T</title></head><body><header>Site</header><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<article><h1>Caf&eacute;</h1><p>Two  words<br>more<p>A <b>last</b> one</article><section id=comments><p>I like it</section><form>Name <input></form></body></html>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text(pages).collect()} == {1: "Café\nTwo words more\nA last one", 2: "", 3: ""}


def test_marked_wrappers_keep_the_article(spark):
    body = "".join(f"<p>{' '.join(prose(40))}</p>" for _ in range(4))
    text = "\n".join(body[3:-4].split("</p><p>"))
    aside = "<aside class=sidebar><p>Most read</p></aside><div id=comments><article><p>I like it</p></article></div>"
    wrappers = ["<div class='content-sidebar-wrap'>", "<div class='has-sidebar'>", "<form id=page>", "<div class='paywall promo'>", "<div class='page no-banner'>"]
    pages = [w + inner + aside for w in wrappers for inner in (f"<main>{body}</main>", f"<article>{body}</article>", f"<div>{body}</div>")]
    pages.append(f"<div class=banner><p>Buy now</p></div>{body}<div hidden><main>{body}</main></div>")
    made = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text(made).collect()} == dict.fromkeys(range(len(pages)), text)


def test_blocks_are_told_apart_without_names(spark):
    body = [" ".join(prose(n)) for n in (12, 45, 60, 14, 38, 50)]
    menu = "<div><ul>" + "".join(f"<li><a href=/{w}>{w}</a></li>" for w in prose(6)) + "</ul></div>"
    around = f"{menu}<div>{' '.join(prose(7))}</div>%s<div>&copy; {' '.join(prose(8))}</div>"
    inner = "<h1>" + body[0] + "</h1>" + "".join(f"<p>{t}</p>" for t in body[1:])
    # names that often mark furniture, around the article's own paragraphs
    named = inner.replace(f"<p>{body[2]}</p>", f"<div class='search-tips'><p>{body[2]}</p></div>").replace(f"<p>{body[4]}</p>", f"<div class=widget>{body[4]}</div>")
    remarks = f"<div class=comments><p>{' '.join(prose(70))}</p><p>{' '.join(prose(80))}</p></div>"
    pages = [around % inner, around % f"<article>{inner}</article>", around % f"<article>{named}</article>", around % f"<article>{inner}{remarks}</article>"]
    made = spark.createDataFrame([(i, "u", p, "clash") for i, p in enumerate(pages + pages[:1])], "page_id long, url string, html string, text string")
    assert [r.text for r in main_text(made).orderBy("page_id").collect()] == ["\n".join(body)] * 5
    assert main_text(made.limit(0)).isEmpty()


def test_tool_calls_are_linked_ordered_and_checked(spark):
    schemas = {"add": {"properties": {"a": {"type": "integer"}, "b": {"type": "number"}}, "required": ["a"]}}
    # made-up tool use
    calls = [(1, "x", 0, "add", '{"b": 1.5, "a": 1}', None), (1, "y", 1, "add", '{"a": "one"}', ["x"]), (1, "z", 2, "sub", "{}", ["y"]), (2, "p", 0, "add", '{"a":1}', ["q"]), (2, "q", 1, "add", '{"a":1}', ["p"])]
    made = spark.createDataFrame(calls, "conv_id long, call_id string, position long, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "x", 1, "2.5"), (1, "x", 2, "again"), (1, "lost", 0, "?")], "conv_id long, call_id string, position long, content string")
    linked = link_tool_calls(made, results, schemas).collect()
    assert [r.record for r in linked if r.problem == "repeated id"] == ['{"call_id":"x","result":"again"}'] and len(linked) == 7
    got = {r.call_id: (r.delay, r.problem, r.n_results) for r in linked if r.problem != "repeated id"}
    assert got == {"x": (0, None, 2), "y": (0, "a is no integer", 0), "z": (0, "unknown tool", 0), "p": (None, "circular", 0), "q": (None, "circular", 0), "lost": (None, "no call", 1)}
    record = link_tool_calls(made, results, schemas).where("call_id = 'x' and problem is null").first().record
    assert record == '{"arguments":{"a":1,"b":1.5},"call_id":"x","name":"add","result":"2.5"}'


def test_ids_hold_within_a_conversation_and_no_row_is_lost(spark):
    schemas = {"add": {"properties": {"a": {"type": "integer"}}}}
    # made-up tool use
    calls = [(c, "call_0", 0, "add", f'{{"a":{c or 0}}}', None) for c in (1, 2, None)] + [(c, "call_1", 2, "add", '{"a":5}', ["call_0"]) for c in (1, None)]
    calls += [(1, "call_0", 4, "add", '{"a":7}', ["call_1"]), (1, None, 6, "add", '{"a":8}', None)]
    results = [(c, "call_0", 1, f"r{c}") for c in (1, 2, None)] + [(1, "call_0", 5, "late"), (2, "call_1", 3, "stray"), (1, None, 7, "unknown")]
    made = spark.createDataFrame(calls, "conv_id long, call_id string, position long, name string, arguments string, needs array<string>")
    answers = spark.createDataFrame(results, "conv_id long, call_id string, position long, content string")
    got = {(r.conv_id, r.position): (r.call_id, r.delay, r.problem, r.n_results, r.record.partition('"result":')[2]) for r in link_tool_calls(made, answers, schemas).collect()}
    assert got == {
        (1, 0): ("call_0", 0, None, 2, '"r1"}'), (2, 0): ("call_0", 0, None, 1, '"r2"}'), (None, 0): ("call_0", 0, None, 1, '"rNone"}'),
        (1, 2): ("call_1", 0, "no result", 0, ""), (None, 2): ("call_1", 0, "no result", 0, ""), (1, 4): ("call_0", 0, "repeated id", 0, ""), (1, 5): ("call_0", None, "repeated id", 0, '"late"}'),
        (2, 3): ("call_1", None, "no call", 1, '"stray"}'), (1, 6): (None, 0, "no id", 0, ""), (1, 7): (None, None, "no id", 0, '"unknown"}'),
    }


def test_long_chains_of_calls_come_in_order(spark):
    schemas = {"add": {"properties": {"a": {"type": "integer"}}}}
    # made-up tool use: 2,000 calls that each need the one before, and some that need later ones
    calls = [(1, f"c{i}", i, "add", '{"a":1}', [f"c{i - 1}"] if i else None) for i in range(2000)]
    later = {0: [5], 1: [0, 9], 2: [8, 8], 3: [2], 4: [4], 5: [], 6: [4], 7: [None], 8: [1], 9: [5]}
    calls += [(2, f"c{i}", i // 2, "add", '{"a":1}', [f"c{n}" for n in needs]) for i, needs in later.items()]
    made = spark.createDataFrame(calls, "conv_id long, call_id string, position long, name string, arguments string, needs array<string>")
    rows = link_tool_calls(made, spark.createDataFrame([], "conv_id long, call_id string, position long, content string"), schemas).collect()
    place = {(r.conv_id, r.call_id): (r.delay, r.position) for r in rows}
    assert len(rows) == len(calls) and {r.call_id for r in rows if r.problem == "circular"} == {"c4", "c6"}
    for conv, call, _, _, _, needs in calls:
        for need in needs or ():
            if (conv, need) in place and place[conv, call][0] is not None:
                assert place[conv, need] < place[conv, call]


def test_empty_tables_give_no_rows(spark, empty):
    for result in (similar_documents(empty), remove_repeats(empty), judge_quality(empty), mix_sources(empty), score_quality(empty, empty)):
        assert result.count() == 0
    assert score_toxicity(empty, empty.select("doc_id", F.lit(1).alias("toxic"))).count() == 0
    assert benchmark_overlaps(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_hash_samples_are_full_and_repeatable(spark):
    rows = spark.range(5000).selectExpr("id", "id % 7 AS extra")
    found = [r.id for r in hash_sample(rows, 300, "id").collect()]
    assert len(set(found)) == 300 and found == [r.id for r in hash_sample(rows.repartition(13), 300, "id").collect()]
    assert found == [r.id for r in rows.orderBy(F.xxhash64("id")).limit(300).collect()]
    assert hash_sample(rows.limit(20), 300, "id").count() == 20 and hash_sample(rows.limit(0), 300, "id").isEmpty()


def test_trie_finds_room_for_words_that_start_many_phrases():
    random.seed(5)
    phrases = [[first, last] for first in range(40) for last in random.sample(range(40, 340), 100)]
    trie = PhraseTrie(phrases)
    total = trie.count(np.array(phrases, np.uint64).ravel(), np.tile([True, False], len(phrases)))
    assert {int(total[trie.state_of[tuple(p)]]) for p in phrases} == {1}


def test_best_phrases_are_found_in_shares(spark):
    random.seed(6)
    rows = [(random.choice("ab"), random.getrandbits(60), random.randrange(50), random.randrange(5)) for _ in range(3000)]
    reach = lambda r: sum(o[0] == r[0] and o[2:] > r[2:] for o in rows) < 20
    found = _in_reach(spark.createDataFrame(rows, "lang string, key long, score long, a long"), 20)
    assert sorted(r.key for r in found.collect()) == sorted(r[1] for r in rows if reach(r))
