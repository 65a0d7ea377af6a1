"""Vector codes, token files and tokenizer alignment against plain versions. All rows are made up."""

import collections
import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from mailsift.llm import alignment, token_files, vector_codes
from mailsift.sources.files import new_run_dir

TEXTS = [
    None,
    "",
    " ",
    "\n\t",
    "one",
    "Don't stop, it's 10.5% <|endoftext|> off!? (ok)",
    "a\t b\xa0 c \n\n d  ",
    "▁marked",
    "Ünï çödé, 日本語。 Σας ΟΔΟΣ İstanbul été 😀",
    "x" * 5000,
    "same words here " * 400,
    "same words here " * 400,
    "</s> <s> <0x41> ² ½ Ⅷ",
]


def documents(spark, texts):
    """A documents table with a clashing column, in no order of ids."""
    rows = [(i, t, -1) for i, t in enumerate(texts)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string")


def plain_codes(rows, parts, entries, rounds):
    """Lloyd's method by comparing every part with every entry."""
    found = np.array([np.floor(np.array(v, float) * 256) for _, v in rows], int).reshape(len(rows), parts, -1)
    books = found[np.argsort([i for i, _ in rows])[:entries]].transpose(1, 0, 2).copy()
    nearest = lambda: np.stack([((found[:, p, None] - books[p][None]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)
    for _ in range(rounds):
        codes = nearest()
        for p in range(parts):
            for e in set(codes[:, p]):
                own = found[codes[:, p] == e, p]
                books[p, e] = own.sum(0) // len(own)
    codes = nearest()
    errors = sum(((found[:, p] - books[p][codes[:, p]]) ** 2).sum(1) for p in range(parts))
    return {i: ("".join(f"{c:02x}" for c in code), int(e)) for (i, _), code, e in zip(rows, codes, errors)}, books


def test_vector_codes_match_plain_comparisons(spark):
    r = np.random.default_rng(1)
    made = [(int(i), r.normal(0, 0.2, 8).astype("float32").tolist()) for i in r.permutation(600)]
    made += [(1000 + i, made[0][1]) for i in range(300)]  # many copies of one vector
    odd = [(2000, None), (2001, [float("nan")] * 8), (2002, [None] + [0.0] * 7), (2003, [float("inf")] * 8)]
    table = vectors(spark, [(i, v, None if i % 3 else i % 5, "x") for i, v in made + odd]).repartition(4)
    codes, books = vector_codes.compress(table, parts=4, entries=16, rounds=2)
    expected, expected_books = plain_codes(made, 4, 16, 2)
    assert {x.vec_id: (x.code, x.error) for x in codes.collect()} == expected
    assert (books == expected_books).all()


def test_vector_codes_of_nothing_and_of_ties(spark):
    codes, books = vector_codes.compress(vectors(spark, [(1, None, 1, "x")]))
    assert codes.count() == 0 and vector_codes.digest(books) == vector_codes.digest(np.zeros(0, int))
    same = [(i, [0.5] * 5, 1, "x") for i in (3, 1, 2, 2)]  # equal entries: the first one wins; five components, filled up
    codes, _ = vector_codes.compress(vectors(spark, same), parts=2, entries=3)
    assert sorted((x.vec_id, x.code, x.error) for x in codes.collect()) == [(1, "0000", 0), (2, "0000", 0), (2, "0000", 0), (3, "0000", 0)]


def test_token_files_hold_what_the_tokenizer_gives(spark):
    table, folder = documents(spark, TEXTS), new_run_dir(spark, "tokens-test")
    listed = token_files.write_tokens(table, folder).collect()
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.DEFAULT_FILE))
    found = {}
    for file in listed:
        for i, start, ids in token_files.documents_in(file.file, file.n_documents, file.n_tokens):
            found[i] = (file.base + start, ids.tolist())
    at = 0
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[i] == (at, ids)
        at += len(ids)
    read = token_files.read_tokens(spark, folder, lambda ids: int(ids.sum())).collect()
    assert {r.doc_id: (r.start, r.summary) for r in read} == {i: (start, sum(ids)) for i, (start, ids) in found.items()}


def test_token_files_of_an_empty_table_and_null_ids(spark):
    folder = new_run_dir(spark, "tokens-test")
    token_files.write_tokens(documents(spark, TEXTS).limit(0), folder)
    assert token_files.read_tokens(spark, folder, len).count() == 0
    folder = new_run_dir(spark, "tokens-test")
    token_files.write_tokens(spark.createDataFrame([(None, "b"), (None, "a"), (-5, "c")], "doc_id long, text string"), folder)
    assert [r.doc_id for r in sorted(token_files.read_tokens(spark, folder, len).collect(), key=lambda r: r.start)] == [None, None, -5]


def plain_alignment(texts):
    """Links by comparing the byte ranges of all neighbouring tokens, from whole texts."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, alignment.BYTE_LEVEL_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    byte_of = {c: b for b, c in enumerate(token_files.byte_characters())}
    spell_a = lambda i: bytes(byte_of[c] for c in first.id_to_token(i))
    spell_b = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    links, found, counts = {}, {}, collections.Counter()
    for k, text in enumerate(texts):
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if not text or b"".join(map(spell_b, b)) != (" " + text).encode():
            links[k], found[k] = [], (0, 0, 0)
            continue
        ends_a, ends_b = np.cumsum([len(spell_a(i)) for i in a]), np.cumsum([len(spell_b(i)) for i in b])
        begins_a, begins_b = np.append(0, ends_a[:-1]), np.append(0, ends_b[:-1])
        links[k] = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b) if begins_a[i] < ends_b[j] and begins_b[j] < ends_a[i]]
        found[k] = len(a), len(b), len(set(ends_a.tolist()) & set(ends_b.tolist()))
        counts.update(set(links[k]))
    best = collections.Counter()
    for (a, _), count in counts.items():
        best[a] = max(best[a], count)
    return {k: (*found[k], len(own), sum(counts[x] == best[x[0]] for x in own), sum(counts[x] for x in own)) for k, own in links.items()}


def test_alignment_matches_plain_comparisons(spark):
    texts = [text if text is None else text[:600] for text in TEXTS]
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align(documents(spark, texts)).collect()}
    assert {k: row[:6] for k, row in got.items()} == plain_alignment(texts)
    assert all(row[6].count("|") == row[2] for row in got.values())
    assert alignment.align(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_perfect_hash_gives_every_pair_a_slot(n):
    pairs = np.random.default_rng(n).choice(1 << 45, n, replace=False)
    kept, tables = alignment.perfect_hash(pairs)
    assert sorted(alignment.slots_of(pairs, kept, tables).tolist()) == list(range(n))
    assert (alignment.slots_of(np.array([1 << 50]), kept, tables) == -1).all()
