"""The corpus operators against brute force, libraries and known cases. All texts are made up."""

import collections
import json
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mailsift.llm import decontaminate, language, lattice, licenses, mixing, ngram_join, quality, queries, token_counts, tool_calls, toxicity
from mailsift.llm.hashing import LETTER_OR_DIGIT, word_hashes
from mailsift.llm.text import most_frequent
from mailsift.llm.vocabulary import MARK, Vocabulary, load_vocabulary

ODD_TEXTS = [None, "", "   ", "\n\t", "one", "a b c", "Ünï çödé 日本語 😀", "x" * 5000, "same words here " * 400]


def documents(spark, texts, **columns):
    """A documents table with a column of a clashing name."""
    rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", [None] * len(texts))[i], -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")


def made_texts(count, seed=1, size=60):
    r = random.Random(seed)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(400)]
    return [" ".join(r.choices(words, k=r.randint(1, size))) for _ in range(count)]


def components(texts, n, percent):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k : k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("n,percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, n, percent):
    monkeypatch.setattr(ngram_join, "CELL_SETS", 4)
    monkeypatch.setattr(ngram_join, "FAMILY_SETS", 12)
    r, texts = random.Random(2), made_texts(60) + ODD_TEXTS
    for base in made_texts(4, seed=3, size=120):
        for _ in range(15):
            words = base.split()
            for _ in range(r.randint(0, max(1, len(words) // 25))):
                words[r.randrange(len(words))] = r.choice(["new", "other"])
            texts.append(" ".join(words).upper())
    got = ngram_join.near_duplicates(documents(spark, texts), n, percent).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == components(texts, n, percent)


def changed_copies(count, changes, seed=5):
    """Copies of one made-up text in each of which other words are replaced."""
    r, base, texts = random.Random(seed), [f"w{k}" for k in range(120)], []
    for i in range(count):
        words = list(base)
        for k in r.sample(range(len(words)), changes[i % len(changes)]):
            words[k] = f"own{i}x{k}"
        texts.append(" ".join(words))
    return texts


def test_large_families_send_few_rows_to_cells(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "CELL_SETS", 4)
    monkeypatch.setattr(ngram_join, "FAMILY_SETS", 12)
    sent, links = [], ngram_join._links
    monkeypatch.setattr(ngram_join, "_links", lambda cells, *rest: (sent.append(cells.count()), links(cells, *rest))[1])
    texts = changed_copies(40, [1, 2, 8])
    got = ngram_join.near_duplicates(documents(spark, texts), 4, 85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == components(texts, 4, 85)
    assert max(sent) <= 40 * 40


def test_large_families_compared_by_shingle(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "CELL_SETS", 4)
    monkeypatch.setattr(ngram_join, "FAMILY_SETS", 12)
    monkeypatch.setattr(ngram_join, "SENT", -1_000_000)  # makes this way the cheaper one
    texts = changed_copies(20, [1, 2, 8])
    got = ngram_join.near_duplicates(documents(spark, texts), 4, 85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == components(texts, 4, 85)


@pytest.mark.parametrize("size", [300, 6000])
def test_trie_compares_few_sets_that_differ_much(monkeypatch, size):
    r = np.random.default_rng(6)
    common = r.integers(0, 1 << 63, size, dtype=np.uint64)
    sets = [np.unique(np.concatenate([common, r.integers(0, 1 << 63, size // 3, dtype=np.uint64)])) for _ in range(30)]
    sets += [s[3:] for s in sets[:5]]
    compared, intersect = [], np.intersect1d
    monkeypatch.setattr(np, "intersect1d", lambda *a, **k: (compared.append(1), intersect(*a, **k))[1])
    trie, found = ngram_join.Trie(sets, 85), []
    for i in range(len(sets)):
        found += [(i, j) for j in trie.links(i)]
        trie.add(i)
    assert found == [(30 + k, k) for k in range(5)]
    assert len(compared) < 20


def test_common_shingles_are_counted_before_rows_move(spark):
    rows = spark.createDataFrame([(1, 5), (1, 7), (1, 7), (2, 5)], "shingle long, digest long")
    several = ngram_join._in_several(rows)
    assert sorted(map(tuple, several.collect())) == [(1, 5, 3, 5, 7), (1, 7, 3, 5, 7), (1, 7, 3, 5, 7)]
    assert "Window" not in several._jdf.queryExecution().executedPlan().toString()


def test_mix_reaches_targets_and_repeats(spark):
    texts = made_texts(900, seed=4)
    source = [["a", "b", "c", None][min(i % 7, 3)] for i in range(len(texts))]
    df = documents(spark, texts + ODD_TEXTS, source=source + ["a"] * len(ODD_TEXTS), lang=["en"] * 1000)
    rows = mixing.mix(df).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(df.repartition(5)).collect()))
    taken, target = collections.Counter(), {}
    for r in rows:
        assert r.copies <= 3
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert math.isclose(sum(target.values()), sum(r.size for r in rows))
    assert all(abs(taken[s] - t) <= 1300 for s, t in target.items())
    assert mixing.mix(df.limit(0)).count() == 0


def test_targets_share_what_capped_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 600), ("b", 10), ("c", 90), (None, 300)], "source string, size long")
    got = {r.source: round(r.target, 6) for r in mixing.source_targets(sizes).collect()}
    # b and c stop at three times their size; a and the null source weigh the same.
    assert got == {"a": 350.0, "b": 30.0, "c": 270.0, None: 350.0}


def test_quality_figures_equal_plain_python(spark):
    texts = ODD_TEXTS + made_texts(40) + ["a b c d a b c d", "x | y # z\nx | y # z\n\nx | y # z", "one two three one two three " * 30]
    got = quality.ledger(documents(spark, texts)).orderBy("doc_id").collect()
    for text, r in zip(texts, got):
        words = [w.decode() for w in (text or "").encode().split()]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(windows)
        again = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert bool(r.failures & 1) == (len(words) < 50)


def test_ablation_counts_what_one_rule_costs(spark):
    entries = spark.createDataFrame([(1,), (3,), (4,), (4,), (0,)], "failures long")
    got = {r.rule: (r.failing, r.only_this_rule) for r in quality.ablation(entries, "v1").collect()}
    assert got["few_words"] == (2, 1) and got["repeated_windows"] == (1, 0) and got["symbols"] == (2, 2)


@pytest.mark.parametrize("bytes_known", [True, False])
def test_token_counts_equal_the_tokenizer_library(spark, bytes_known):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = Vocabulary(load_vocabulary().scores, bytes_known)
    low = min(vocabulary.scores.values())
    pieces = [("<unk>", low), *vocabulary.scores.items(), *((f"<0x{b:02X}>", low) for b in range(256) if bytes_known)]
    reference = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=bytes_known))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(replacement=MARK, prepend_scheme="always", split=True)
    texts = ODD_TEXTS + made_texts(40) + [" a  b ", "a▁b", "тест͸͹ ͸"]
    got = token_counts.count_tokens(documents(spark, texts), vocabulary).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [len(reference.encode(t or "").ids) for t in texts]


def test_spellings_add_up_over_all_segmentations():
    model = lattice.Spelling.of({MARK: 1, MARK + "a": 2, "a": 1, "b": 2, "ab": 3, "": 2} | {f"<0x{b:02X}>": 0.01 for b in range(256)})

    def total(word, start=0):
        if start == len(word):
            return model.pieces[""]
        return sum(model.pieces.get(word[start:end], 0) * total(word, end) for end in range(start + 1, len(word) + 1))

    for word in ("a", "ab", "abab", "bbaab"):
        assert math.isclose(10 ** model.log10(word), total(MARK + word))
    assert math.isclose(model.log10("ab" * 3000) - model.log10("ab" * 2999), model.log10("ab" * 50) - model.log10("ab" * 49), abs_tol=1e-6)


def test_spelling_is_learned_in_two_rounds(spark):
    words = sorted({w for t in made_texts(60, seed=10) for w in t.split()})
    counts = spark.createDataFrame([(w.encode(), [1]) for w in words], "word binary, n array<long>")
    once, usual = (lattice.learn_spelling(counts, load_vocabulary(), **rounds) for rounds in ({"rounds": 1}, {}))
    assert sum(map(usual.log10, words)) > sum(map(once.log10, words)) + 1


def test_words_of_any_length_teach_the_spelling(spark):
    model = lattice.Spelling.from_vocabulary(load_vocabulary())
    for word in ("ab", "日本語" * 10, "abcde" * 2000, "͸" * 300):
        used = collections.Counter()
        for piece, share in model.expected(word):
            used[piece] += share
        size = sum(n * (1 / len("͸".encode()) if piece.startswith("<0x") else len(piece)) for piece, n in used.items())
        assert math.isclose(size, len(word) + 1, rel_tol=1e-6)
    counts = spark.createDataFrame([(("語" * 40).encode(), [1])], "word binary, n array<long>")
    assert lattice.learn_spelling(counts, load_vocabulary()).log10("語" * 9) > model.log10("語" * 9) + 1


def test_likelihoods_beat_half_counts_on_a_mixture_of_languages(spark, monkeypatch):
    monkeypatch.setattr(lattice, "REMEMBERED_WORDS", 50)
    texts = [t for pair in zip(made_texts(300, seed=5), made_texts(300, seed=6)) for t in pair] + ODD_TEXTS
    df = documents(spark, texts, lang=["x", "y"] * 300 + [None] * len(ODD_TEXTS))
    got = lattice.score_documents(df, F.col("doc_id") % 5 != 1, load_vocabulary()).orderBy("doc_id").collect()
    counts, seen = collections.Counter(), 0
    for i, t in enumerate(texts):
        if i % 5 != 1:
            counts.update([*lattice.words_of((t or "").encode()), None])
    total, kinds = sum(counts.values()), len(counts)
    for text, r in zip(texts, got):
        tokens = [*lattice.words_of((text or "").encode()), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens), abs_tol=1e-6)
        assert r.score < 0
    held_out = [r for i, r in enumerate(got[:600]) if i % 5 == 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_suffix_automaton_knows_exactly_the_substrings():
    text = "abcabxabcd"
    moves = language.suffix_automaton(text)
    for a in range(len(text)):
        for b in range(a + 1, len(text) + 1):
            assert language.phrases(text[a:b], moves) == 1
    assert language.phrases("abcdabx", moves) == 2 and language.phrases("zab", moves) == 2


def test_languages_of_held_out_documents(spark, small_tables):
    got = queries.document_languages(spark, small_tables).join(spark.read.parquet(f"{small_tables}/documents.parquet"), "doc_id")
    held_out = got.filter("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in held_out) >= 0.95 * len(held_out)
    detect = language.detector({"en": " the and ", "de": " der und "})
    odd = documents(spark, ODD_TEXTS + ["12 !!"]).select(detect("text").alias("d")).collect()
    assert [r.d.lang_pred == "und" for r in odd] == [True] * 4 + [False] * 5 + [True]


def test_language_stage_drops_what_fits_no_learned_language(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text", "lang")
    r = random.Random(11)
    strange = [
        "Это предложение написано по-русски, и здесь нет других языков",
        "日本語で書かれた文章です。 他の言語はここにありません。",
        "Tämä on suomenkielinen lause, jossa kerrotaan kuinka järvet ja metsät kattavat suurimman osan maasta, ja kuinka talvella lumi peittää kaiken alleen moneksi kuukaudeksi",
        # Letters drawn at random for this test.
        " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(2, 9))) for _ in range(80)),
    ]
    more = spark.createDataFrame([(-1 - k, text, None) for k, text in enumerate(strange)], docs.schema)
    kept = {row.doc_id for row in corpus_pipeline.known_language(spark, docs.unionByName(more), "").collect()}
    clean = {row.doc_id for row in docs.filter(r"text rlike '\\p{L}'").collect()}
    assert min(kept) >= 0 and len(clean - kept) <= 0.01 * len(clean)
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == docs.count()


def test_toxic_words_are_found_also_when_changed(spark):
    clean, insults = made_texts(400, seed=7), ["scoundrel", "nitwit", "blockhead"]
    texts = [t + f" {insults[i % 3]} {insults[(i + 1) % 3]}" if i % 5 == 0 else t for i, t in enumerate(clean)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(300, None)], "doc_id long, toxic int")
    model = toxicity.learn(documents(spark, texts), labels)
    more = texts[300:] + ["bad feb scoundxrel", "cafe n i t w i t"] + ODD_TEXTS
    scores = [r.s.score for r in documents(spark, more).select(toxicity.scorer(model)("text").alias("s")).collect()]
    assert sum((s >= 0.3) == (i % 5 == 0) for i, s in enumerate(scores[:100])) >= 97
    assert scores[101] >= 0.3 and max(scores[102:]) < 0.3
    assert model.margin("scoundxrel") > model.margin("cabbage")
    assert toxicity.learn(documents(spark, texts), labels.filter("toxic = 0")) is None


def test_rare_insults_are_learned_from_many_labels(spark):
    order = [r.id for r in spark.range(13_000).orderBy(F.xxhash64("id"), "id").collect()]
    texts = made_texts(13_000, seed=13, size=8)
    for k, i in enumerate(order):
        if k % 10 == 0:
            texts[i] += " scoundrel" if k < 10_500 else " nitwit"
    labels = spark.createDataFrame([(i, int(k % 10 == 0)) for k, i in enumerate(order)], "doc_id long, toxic int")
    model = toxicity.learn(documents(spark, texts), labels)
    scores = [r.s.score for r in documents(spark, ["bad feb nitwit", "bad feb"]).select(toxicity.scorer(model)("text").alias("s")).collect()]
    assert scores[0] >= 0.3 > scores[1]


def test_benchmark_items_are_found_whole_and_only_then(spark):
    items = made_texts(40, seed=8, size=90)
    items = [f"{t} what is asked? {t[::-1]}" for t in items]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    question, answer = decontaminate.question_and_answer(F.col("text"))
    table = table.select("item_id", question.alias("question"), answer.alias("answer"))
    assert table.first().question.endswith("?")
    plain = made_texts(60, seed=9, size=500)
    texts = plain + [f"{plain[i]} {items[i].upper()} {plain[i + 1]}" for i in range(40)] + ODD_TEXTS
    for part in (1000, 15):
        got = decontaminate.leaks(documents(spark, texts), table, index_items=part).collect()
        assert {(r.doc_id, r.item_id) for r in got} == {(60 + i, i) for i in range(40)}
    assert decontaminate.leaks(documents(spark, texts), table.limit(0)).count() == 0


def test_benchmark_items_with_a_changed_short_answer_are_found(spark):
    question = "which of the old harbour towns along the northern coast had a lighthouse before the war?"
    answers = ["only grey haven did", "it was built of red stone by seven brothers"]
    items = spark.createDataFrame([(i, question, a) for i, a in enumerate(answers)], "item_id long, question string, answer string")
    plain = made_texts(1, seed=12, size=300)[0]
    ends = ["only green haven did", "only haven did", "nobody can say now", "it was built of white stone by seven brothers", "did haven grey only"]
    texts = [f"{plain} {question} {end} {plain}" for end in ends] + [f"{plain} only green haven did {plain}"]
    got = decontaminate.leaks(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 0), (1, 0), (3, 1)}


def test_licence_notices_with_changed_words(spark):
    mit = licenses.TEMPLATES[6][1]
    texts = ODD_TEXTS + ["All rights reserved. ALL RIGHTS, reserved", f"before it {mit.replace('hereby ', '')} and after", "licensed under nothing", "work under CC-BY"]
    got = licenses.scan(documents(spark, texts)).orderBy("doc_id").collect()[len(ODD_TEXTS) :]
    assert [[(p.label, p.word) for p in r.places] for r in got] == [[("reserved", 0), ("reserved", 3)], [], [], [("cc-by", 2)]]
    assert [r.notices for r in got] == [[], ["mit"], [], []] and got[2].score == 0


def test_short_licence_notices_with_other_wordings(spark):
    cases = {
        "Licensed under the Apache License 2.0": ["apache-2.0"],
        "It is licensed under Apache License, Version 2.0, as before": ["apache-2.0"],
        "Released under MIT License": ["mit"],
        "Available under the terms of the MIT License": ["mit"],
        "Distributed under the BSD 3-Clause License": ["bsd"],
        "Licensed under CC BY-SA": ["cc-by-sa"],
        "Licensed under the GPL": ["gpl"],
        "Released under the Example License": [],
        "She studied under the MIT professor": [],
        "The plans came into the public domain": [],
        "Released under": [],
        "MIT License": [],
    }
    got = licenses.scan(documents(spark, list(cases))).orderBy("doc_id").collect()
    assert {text: r.notices for text, r in zip(cases, got)} == cases
    place = licenses.short_notices(documents(spark, [None, "", "This is released under MIT License now"])).first()
    assert (place.doc_id, place.first_word, place.last_word, place.coverage) == (2, 2, 5, 0.8)


def test_tool_calls_are_linked_checked_and_ordered(spark):
    tools = spark.createDataFrame([("find", [("q", "string", True), ("n", "integer", False)])], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    rows = [
        (1, 5, "assistant", "b", "find", '{"q": {"$result": "a"}, "n": 2}'),
        (1, 0, "tool", "a", None, '{"z": 1, "a": {"d": 1, "c": 2}}'),
        (1, 1, "assistant", "a", "find", '{"n": "two", "q": "x"}'),
        (1, 6, "tool", "b", None, "plain text"),
        (2, 0, "assistant", "c", "find", '{"q": {"$result": "d"}}'),
        (2, 1, "assistant", "d", "find", '{"q": {"$result": "c"}}'),
        (2, 2, "assistant", "e", "lose", "no json"),
        (2, 3, "tool", "f", None, None),
        (None, 3, "tool", None, None, "lost"),
    ]
    got = {r.call_id: r for r in tool_calls.link(spark.createDataFrame(rows, "conv_id long, turn int, role string, call_id string, name string, content string"), tools).collect()}
    assert {k: (r.step, r.errors) for k, r in got.items()} == {
        "a": (1, ["n is not integer"]),
        "b": (5, []),
        "c": (None, ["no result", "circular use"]),
        "d": (None, ["no result", "circular use"]),
        "e": (0, ["unknown tool", "no result"]),
        "f": (None, ["no call"]),
    }
    assert got["a"].result == '{"a":{"c":2,"d":1},"z":1}' and got["b"].result == '"plain text"'
    assert json.loads(got["b"].exchange)["arguments"] == {"n": 2, "q": {"$result": "a"}}


def test_calls_come_after_those_that_they_use(spark):
    """A long chain in order of turns, and random uses in which some go forwards."""
    r = random.Random(5)
    use = lambda ids: json.dumps({f"a{k}": {"$result": i} for k, i in enumerate(ids)})
    calls = {(1, str(k)): [str(k - 1)] if k else [] for k in range(1000)}
    for conv in range(2, 12):
        order = r.sample(range(8), 8)  # a call may use those before it here, whatever their turns
        calls |= {(conv, str(i)): [str(j) for j in order[:at] if r.random() < 0.3] for at, i in enumerate(order)}
    rows = [(conv, int(i), "assistant", i, "t", use(needed)) for (conv, i), needed in calls.items()]
    tools = spark.createDataFrame([], "name string, parameters array<struct<name:string,type:string,required:boolean>>")
    linked = tool_calls.link(spark.createDataFrame(rows, "conv_id long, turn int, role string, call_id string, name string, content string"), tools)
    step = {(x.conv_id, x.call_id): x.step for x in linked.select("conv_id", "call_id", "step").collect()}
    assert all(step[conv, i] > step[conv, j] for (conv, i), needed in calls.items() for j in needed)


def test_digits_alone_have_no_language(spark):
    detect = language.detector({"en": " the and ", "de": " der und "})
    texts = spark.createDataFrame([("10² ½",), ("and",), (None,)], "text string")
    assert [x.f.lang_pred for x in texts.select(detect("text").alias("f")).collect()] == ["und", "en", "und"]


@pytest.mark.parametrize("seed", range(5))
def test_block_maxima_lose_no_item(seed):
    draw = random.Random(seed)
    words = lambda n: " ".join(f"w{int(draw.paretovariate(0.7)) % 300}" for _ in range(n))
    questions, answers = [words(draw.randint(0, 12)) for _ in range(70)], [words(draw.randint(0, 5)) for _ in range(70)]
    texts = [words(draw.randint(0, 400)) + " " + draw.choice(questions) + " " + words(3) for _ in range(30)] + ["", "unheard"]
    index = decontaminate.build_index(questions, answers)
    hashes, first = word_hashes(pa.array(texts), LETTER_OR_DIGIT)
    expected = {}
    for row, start, end in decontaminate._passages(first, index.passage).T.tolist():
        scores = collections.Counter()
        for word in set(hashes[start:end].tolist()):
            for k in np.flatnonzero(index.terms == word):
                for p in range(index.first[k], index.first[k + 1]):
                    scores[int(index.items[p])] += index.weights[p]
        expected |= {(row, start, end, item): score for item, score in scores.items() if score >= 0.5}
    found = {tuple(map(int, hit[:4])): hit[4] for hit in decontaminate._search(index, hashes, first, 0.5)}
    assert expected and found == pytest.approx(expected)


def test_most_frequent_rows_are_taken_by_count(spark):
    counts = [1000, 999, 50, 50, 50, 7, 3, 3, 1, 1, 1, 1]
    rows = spark.createDataFrame(list(enumerate(counts)), "id long, n long").repartition(5)
    taken = lambda limit: [r["n"] for r in most_frequent(rows, "n", limit)]
    assert taken(100) == counts
    assert taken(9) == counts[:8]
    assert taken(4) == counts[:2]  # equal counts are taken together or not at all
    assert taken(0) == [] and most_frequent(rows.filter("n < 0"), "n", 5) == []


def test_short_items_prove_no_leak(spark):
    docs = spark.createDataFrame([(1, "we went home and slept"), (2, "what is the capital of France? Paris"), (3, "Paris is a town")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "Home", ""), ("b", "What is the capital of France?", "Paris"), ("c", "", "Paris")], "item_id string, question string, answer string")
    assert {(x.doc_id, x.item_id) for x in decontaminate.leaks(docs, items).collect()} == {(2, "b")}


def test_all_stages_of_the_corpus_pipeline(spark, tmp_path):
    """Good, repeated, near, leaked and poor texts, each in the stage that should see to it."""
    *good, other = [" ".join(made_texts(90, seed=100 + i, size=2)) for i in range(61)]
    leaked = " the old miller counted eleven silver coins beside a frozen river at dawn. he kept nine of them."
    texts = [*good, good[0], good[1] + " end", other + leaked, "too short", None, ""]
    rows = [(i, t, "en", f"s{i % 2}", 0) for i, t in enumerate(texts)]
    rows.append(rows[5])  # a row that stands twice
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, kind).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked.strip())], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    n = len(good)
    assert kept["quality rules"] == sorted([*range(n + 3), 5]) == kept["language"]
    assert kept["near duplicates"] == [*range(n), n + 2]
    assert kept["benchmark items"] == [*range(n)]
    assert set(kept["source mix"]) <= set(range(n))
