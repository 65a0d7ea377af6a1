"""Benchmark items inside training documents, found with a BM25 index of the items.

The items are indexed and the documents are the queries. Each document is cut
into overlapping passages. A passage's score for an item is its BM25 score as
a share of the item's score for itself, so one threshold suits short and long
items. Items lie in blocks that hold each term's largest weight; where the
terms of a passage can't reach the threshold even with these, no item of the
block is scored. What is retrieved is then verified: enough of the item's
question and of its answer must stand in the passage word for word. One changed
word breaks most trigrams of a short answer, so that is looked up by its words
in order, right after the question.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.hashing import LETTER_OR_DIGIT, chunks, in_order, ngram_hashes, word_hashes

PASSAGE_WORDS = 128
THRESHOLD = 0.5
OVERLAP = 0.6
GRAM = 3
DRIFT = 3  # words by which a changed question may move its answer
BLOCK_ITEMS = 16
INDEX_ITEMS = 20_000

_K1, _B = 1.2, 0.75


def question_and_answer(text: Column) -> tuple[Column, Column]:
    """An item's last sentence as its answer, all before it as its question.

    A text of one sentence is all question, with an empty answer.
    """
    question = F.regexp_extract(text, r"(?s)^(.*[.?!\n])\s*\S", 1)
    answer = F.trim(F.substring(text, F.length(question) + 1, F.length(text)))
    alone = F.trim(question) == ""
    return F.when(alone, text).otherwise(question), F.when(alone, F.lit("")).otherwise(answer)


@dataclass
class Index:
    """Inverted index of a set of items, small enough for every executor."""

    terms: np.ndarray  # sorted term hashes
    first: np.ndarray  # where each term's postings begin
    items: np.ndarray  # postings: item numbers, ascending within a term
    weights: np.ndarray  # postings: share of the item's own score
    ceilings: np.ndarray  # the largest weight of each term in each block that has it
    blocks: np.ndarray  # the blocks of ``ceilings``, ascending within a term
    first_block: np.ndarray  # where each term's ceilings begin
    n_blocks: int
    grams: list[tuple[np.ndarray, np.ndarray]]  # per item, n-grams of question and answer
    words: list[tuple[np.ndarray, np.ndarray]]  # per item, words of question and answer
    passage: int  # words of a passage; every item stands whole in one of two that overlap by half


def build_index(questions: list[str | None], answers: list[str | None]) -> Index:
    """Index of the items whose questions and answers are given."""
    parts = [word_hashes(pa.array(texts, pa.string()), LETTER_OR_DIGIT) for texts in (questions, answers)]
    of = lambda k, i: parts[k][0][parts[k][1][i] : parts[k][1][i + 1]]
    words = [np.concatenate([of(0, i), of(1, i)]) for i in range(len(questions))]
    lengths = np.array([len(w) for w in words], float)
    counted = [np.unique(w, return_counts=True) for w in words]
    number = np.repeat(np.arange(len(words)), [len(t) for t, _ in counted])
    term = np.concatenate([t for t, _ in counted] or [np.zeros(0, np.uint64)])
    tf = np.concatenate([c for _, c in counted] or [np.zeros(0)]).astype(float)
    terms, at, df = np.unique(term, return_inverse=True, return_counts=True)
    idf = np.log1p((len(words) - df + 0.5) / (df + 0.5))
    usual = max(lengths.mean(), 1.0) if len(lengths) else 1.0
    weight = idf[at] * tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * lengths[number] / usual))
    weight /= np.bincount(number, weight, len(words))[number]
    order = np.lexsort((number, at))
    n_blocks = -(-len(words) // BLOCK_ITEMS)
    held, where = np.unique(at * n_blocks + number // BLOCK_ITEMS, return_inverse=True)
    ceilings = np.zeros(len(held))
    np.maximum.at(ceilings, where, weight)
    blocks, first_block = held % max(n_blocks, 1), np.searchsorted(held, np.arange(len(terms) + 1) * n_blocks)
    # A part too short for an n-gram is judged by the whole item.
    grams = [tuple(np.unique(ngram_hashes(of(k, i) if len(of(k, i)) >= GRAM else words[i], GRAM)) for k in (0, 1)) for i in range(len(words))]
    passage = max(PASSAGE_WORDS, 2 * int(lengths.max(initial=0)))
    both = [(of(0, i), of(1, i)) for i in range(len(words))]
    return Index(terms, np.append(0, np.cumsum(df)), number[order], weight[order], ceilings, blocks, first_block, n_blocks, grams, both, passage)


def _after_question(question: np.ndarray, answer: np.ndarray, passage: np.ndarray, present: np.ndarray) -> float:
    """Share of the answer's words that follow the question in the passage, in order.

    Each trigram of the question that stands in the passage tells where the
    answer should begin; places named by half as many as the best are tried.
    """
    grams = ngram_hashes(question, GRAM)
    at, place = np.nonzero(present[:, None] == grams[None, :])
    begins, votes = np.unique(at - place + len(question), return_counts=True)
    likely = begins[2 * votes >= votes.max(initial=0)].tolist()
    spans = [passage[max(begin - DRIFT, 0) : max(begin + len(answer) + DRIFT, 0)].tolist() for begin in likely]
    return max((in_order(answer.tolist(), span) / len(answer) for span in spans), default=0.0)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _passages(first: np.ndarray, length: int) -> np.ndarray:
    """Row number, first word and end of every passage of texts that begin at ``first``."""
    sizes, step = np.diff(first), length // 2
    count = np.where(sizes > 0, np.maximum(0, -(-(sizes - length) // step)) + 1, 0)
    row = np.repeat(np.arange(len(sizes)), count)
    start = first[row] + _ranges(np.zeros_like(count), count) * step
    return np.stack([row, start, np.minimum(start + length, first[row + 1])])


def _search(index: Index, words: np.ndarray, first: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int, int, float]]:
    """Row, first word, end, item and score of every passage and item that reach the threshold."""
    if not len(index.terms) or not len(words):
        return
    known = np.searchsorted(index.terms, words) % len(index.terms)
    place = np.flatnonzero(index.terms[known] == words)
    row, start, end = _passages(first, index.passage)
    low = np.searchsorted(place, start)
    sizes = np.searchsorted(place, end) - low
    passage = np.repeat(np.arange(len(row)), sizes)
    term = known[place[_ranges(low, sizes)]]
    pair = np.unique(passage * len(index.terms) + term)  # each term counts once in a passage
    passage, term = np.divmod(pair, len(index.terms))
    if not len(pair):
        return
    begins = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
    # The most that the terms of each passage can give any item of each block.
    ends = np.append(begins[1:], len(passage))
    own = index.first_block[term + 1] - index.first_block[term]
    at = _ranges(index.first_block[term], own)
    cell = np.repeat(np.repeat(np.arange(len(begins)), ends - begins), own) * index.n_blocks + index.blocks[at]
    ceiling = np.bincount(cell, index.ceilings[at], len(begins) * index.n_blocks).reshape(-1, index.n_blocks)
    for k in np.flatnonzero((ceiling >= threshold - 1e-4).any(axis=1)):
        own = term[begins[k] : ends[k]]
        posting = _ranges(index.first[own], index.first[own + 1] - index.first[own])
        open_block = ceiling[k] >= threshold - 1e-4
        posting = posting[open_block[index.items[posting] // BLOCK_ITEMS]]
        scores = np.bincount(index.items[posting], index.weights[posting])
        p = passage[begins[k]]
        for item in np.flatnonzero(scores >= threshold):
            yield row[p], start[p], end[p], item, scores[item]


def leaks(
    documents: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP, index_items: int = INDEX_ITEMS
) -> DataFrame:
    """Benchmark items that stand in documents: ``doc_id``, ``item_id``, ``score``,
    ``question_overlap``, ``answer_overlap``, one row per document and item.

    ``items`` has ``item_id``, ``question`` and ``answer``. Every passage of
    every document is a query. The overlaps are the shares of the item's word
    trigrams found in the passage, in any case; both must reach ``overlap``. A part of
    fewer than three words is judged by the trigrams of the whole item, and an
    item of one or two words proves nothing and is never found. For the answer,
    the share of its words that follow the question in order counts where it is
    higher. Null and empty texts match nothing. The items are
    read in parts of ``index_items``, so an index always fits a task, and the
    documents are searched once for each part.
    """
    spark, kind = documents.sparkSession, documents.schema["doc_id"].dataType.simpleString()
    item_kind = items.schema["item_id"].dataType.simpleString()
    parts = -(-items.count() // index_items)
    found = None
    for part in range(parts):
        mine = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part) if parts > 1 else items
        rows = mine.select("item_id", F.lower("question").alias("question"), F.lower("answer").alias("answer")).collect()
        shared = spark.sparkContext.broadcast(([r["item_id"] for r in rows], build_index([r["question"] for r in rows], [r["answer"] for r in rows])))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, index = shared.value
            for batch in batches:
                out: dict[tuple, tuple] = {}
                for begin, stop in chunks(batch.column("text")):
                    words, first = word_hashes(batch.column("text")[begin:stop], LETTER_OR_DIGIT)
                    for row, start, end, item, score in _search(index, words, first, threshold):
                        present = ngram_hashes(words[start:end], GRAM)
                        shares = [float(np.isin(grams, present).mean()) if len(grams) else 0.0 for grams in index.grams[item]]
                        question, answer = index.words[item]
                        if shares[0] >= overlap > shares[1] and len(answer):
                            shares[1] = max(shares[1], _after_question(question, answer, words[start:end], present))
                        if min(shares) >= overlap:
                            key = (begin + row, item)
                            out[key] = max(out.get(key, (0.0,)), (float(score), *shares))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array([row for row, _ in out], pa.int64())),
                        pa.array([ids[item] for _, item in out]),
                        *(pa.array([v[k] for v in out.values()], pa.float64()) for k in range(3)),
                    ],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                )

        hits = documents.select("doc_id", F.lower("text").alias("text")).mapInArrow(
            search, f"doc_id {kind}, item_id {item_kind}, score double, question_overlap double, answer_overlap double"
        )
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return spark.createDataFrame([], f"doc_id {kind}, item_id {item_kind}, score double, question_overlap double, answer_overlap double")
    return found
