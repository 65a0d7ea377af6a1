"""Near-duplicate documents by an exact Jaccard join of their word n-gram sets.

1. Documents with equal sets share a digest and count as one from here on.
2. A document can only have a partner if most of its n-grams occur in some
   other set. Those n-grams whose hash falls in a fixed range are counted over
   all documents, and documents with too many unshared ones drop out. This
   bound loses no pair.
3. The sets that remain are put in one global order, frequent n-grams last.
   Similar sets then share an n-gram among their first few and are of about
   the same size, so sets for which both hold are brought together in cells of
   bounded size.
4. Each cell stores its sets in a trie. A set is looked up along all branches
   at once, sharing the overlap counted so far, and leaves a branch as soon as
   the n-grams missed exceed what its length allows. Of the sets found there,
   short signatures rule out most that are too different, and the n-grams of
   the others are compared.

Only groups are returned, so sets already known to be in one group are not
compared again. That keeps a very large group of near copies linear.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.hashing import chunks, mixed, ngram_hashes, word_hashes
from mailsift.llm.memo import tidy
from mailsift.llm.text import most_frequent, rows_with, stored
from mailsift.operators.components import connected_components

CELL_SETS = 512
FAMILY_SETS = 16_384
FREQUENT = 8
FREQUENT_KEPT = 200_000
HANDED_ON = 500_000  # n-grams that a task gathers before it hands them on
BAND = 4  # size classes compared together
SENT = 1_500  # comparisons that take as long as sending a set to a cell


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of every text; fewer than ``n`` words are one n-gram."""
    for start, stop in chunks(texts):
        words, first = word_hashes(texts[start:stop])
        grams = ngram_hashes(words, n)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield np.unique(grams[a : b - n + 1]) if b - a >= n else ngram_hashes(words[a:b], b - a)[: b - a and 1]


def _may_miss(size: np.ndarray | int, percent: int):
    """How many of ``size`` n-grams a set that is similar may lack."""
    return size * (100 - percent) // 100


def _size_class(size: int, percent: int) -> np.uint64:
    """Number of the class that holds ``size``; similar sizes are in the same or in neighbouring classes."""
    return np.uint64(math.log(max(size, 1)) / -math.log(percent / 100) + 1e-9)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For every set, bits that tell whether an odd number of its n-grams falls on them.

    Two signatures never differ in more bits than their sets do in n-grams. They
    have more bits than the largest set has n-grams, so they tell large sets apart too.
    """
    bits = 1 << max(10, max(map(len, sets), default=0).bit_length())
    signatures = np.zeros((len(sets), bits // 64), np.uint64)
    for signature, grams in zip(signatures, sets):
        odd = np.bincount((grams % np.uint64(bits)).view(np.int64), minlength=bits) & 1
        signature[:] = np.packbits(odd.astype(bool)).view(np.uint64)
    return signatures


def _digest(grams: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(grams * np.uint64(0x9E3779B97F4A7C15) + (grams >> np.uint64(29)), initial=np.uint64(len(grams))).astype(np.int64))


def _sampled(grams: np.ndarray, percent: int) -> np.ndarray:
    """The n-grams of a sorted set whose hash is in the counted range, twice what may be missed."""
    return grams[: np.searchsorted(grams, np.uint64(2 * (100 - percent) * ((1 << 64) // 100)))]


def _describe(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id``, set size, digest (null for an empty set) and number of counted n-grams."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(g), _digest(g) if len(g) else None, len(_sampled(g, percent))) for g in shingle_sets(batch.column("text"), n)]
            columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "digest", "counted"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(tidy(describe), f"doc_id {kind}, n_shingles long, digest long, counted long")


def _two_columns(grams: list[np.ndarray], digests: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.concatenate(digests))], ["shingle", "digest"])


def _counted_shingles(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """``shingle`` and ``digest`` of the n-grams in the counted range, once per set and partition."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            grams, digests, held = [], [], 0
            for g in shingle_sets(batch.column("text"), n):
                if len(g) and (digest := _digest(g)) not in seen:
                    seen.add(digest)
                    grams.append(_sampled(g, percent))
                    digests.append(np.full(len(grams[-1]), digest))
                    held += len(grams[-1])
                if held > HANDED_ON:
                    yield _two_columns(grams, digests)
                    grams, digests, held = [], [], 0
            if grams:
                yield _two_columns(grams, digests)

    return documents.select("text").mapInArrow(tidy(emit), "shingle long, digest long")


def _first_shingles(sets: DataFrame, n: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``digest``, ``shingle`` and its ``place`` for the first n-grams of each set in the global order.

    Each n-gram is combined with the set's size class and with the next one.
    Similar sets are at most one class apart, so they have a combination in common.
    """
    shared = sets.sparkSession.sparkContext.broadcast(frequent)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(np.zeros(0, np.int64),) * 3]
            for digest, grams in zip(batch.column("digest").to_pylist(), shingle_sets(batch.column("text"), n)):
                first = in_order(grams, shared.value)[: _may_miss(len(grams), percent) + 1]
                place = np.tile(np.arange(len(first)), 2)
                size = np.repeat(_size_class(len(grams), percent) + np.arange(2, dtype=np.uint64), len(first))
                out.append((np.full(len(place), digest), mixed(first[place] + size).view(np.int64), place))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["digest", "shingle", "place"])

    return sets.select("digest", "text").mapInArrow(tidy(emit), "digest long, shingle long, place long")


def in_order(grams: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A sorted set in the global order: by hash, then the frequent n-grams by their rank.

    ``frequent`` has their hashes, sorted, and the rank of each.
    """
    known, rank = frequent
    if not len(known):
        return grams
    at = np.searchsorted(known, grams) % len(known)
    late = known[at] == grams
    return np.concatenate([grams[~late], grams[late][np.argsort(rank[at[late]])]])


class Trie:
    """Sets in the global order, found again by similarity.

    A branch that only one set uses holds that set's number in place of nodes.
    """

    def __init__(self, sets: list[np.ndarray], percent: int, groups: list[int] | None = None):
        self.sets, self.percent, self.root = sets, percent, {}
        first: dict[int, int] = {}  # sets that are known to be in one group begin as one
        self.group = [first.setdefault(g, i) for i, g in enumerate(groups or range(len(sets)))]
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.signatures = _signatures(sets)

    def _top(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = i = self.group[self.group[i]]
        return i

    def add(self, i: int) -> None:
        grams, node, depth = self.sets[i], self.root, 0
        while True:
            step = int(grams[depth]) if depth < len(grams) else None
            child = node.get(step)
            if child is None:
                node[step] = i
                return
            depth += 1
            if not isinstance(child, dict):
                other = self.sets[child]
                child = node[step] = {int(other[depth]) if depth < len(other) else None: child}
            node = child

    def links(self, i: int) -> Iterator[int]:
        """Stored sets similar to set ``i``, one at least of every group that has any."""
        grams, percent = self.sets[i], self.percent
        at = {g: k for k, g in enumerate(grams.tolist())}
        longest = len(grams) * 100 // percent
        stack, reached = [(self.root, 0, 0)], []
        while stack:
            node, depth, shared = stack.pop()
            for gram, child in node.items():
                if not isinstance(child, dict):
                    reached.append(child)
                    continue
                place = at.get(gram)
                both = shared + (place is not None)
                passed = place + 1 - both if place is not None else 0
                if depth + 1 - both <= _may_miss(longest, percent) and passed <= _may_miss(len(grams), percent):
                    stack.append((child, depth + 1, both))
        for j in self._close(i, np.array(reached, np.int64)):
            if self._similar(i, j):
                self.group[self._top(i)] = self._top(j)
                yield j

    def _close(self, i: int, others: np.ndarray) -> list[int]:
        """Those of the ``others`` whose signature leaves it open whether they are similar to set ``i``."""
        differ = np.bitwise_count(self.signatures[others] ^ self.signatures[i]).sum(axis=1, dtype=np.int64)
        return others[differ * (100 + self.percent) <= (self.sizes[others] + self.sizes[i]) * (100 - self.percent)].tolist()

    def _similar(self, i: int, j: int) -> bool:
        a, b = self.sets[i], self.sets[j]
        if 100 * min(len(a), len(b)) < self.percent * max(len(a), len(b)) or self._top(i) == self._top(j):
            return False
        common = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * common >= self.percent * (len(a) + len(b) - common)


def _links(cells: DataFrame, sets: DataFrame, n: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Links ``src``, ``dst`` between the sets that share a ``cell``, but not between those of one ``part``."""
    shared = sets.sparkSession.sparkContext.broadcast(frequent)

    def join(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        digests = table.column("digest").to_pylist()
        trie = Trie([in_order(g, shared.value) for c in table.column("text").chunks for g in shingle_sets(c, n)], percent, table.column("part").to_pylist())
        found = []
        for i in range(len(digests)):
            found += [(digests[i], digests[j]) for j in trie.links(i)]
            trie.add(i)
        return pa.table({"src": pa.array([a for a, _ in found], pa.int64()), "dst": pa.array([b for _, b in found], pa.int64())})

    return cells.join(sets.select("digest", "text"), "digest").select("cell", "digest", "part", "text").groupBy("cell").applyInArrow(join, "src long, dst long")


def _blocks(n: str) -> F.Column:
    return F.ceil(F.col(n) / CELL_SETS).cast("int")


def _block(n: str) -> F.Column:
    return F.pmod(F.xxhash64("digest"), F.greatest(_blocks(n), F.lit(1))).cast("int")


def _open_cells(first: DataFrame, known: DataFrame) -> DataFrame:
    """Cells for the sets that share one of their first n-grams but no group yet.

    Among the sets with an n-gram, those of the largest group need no comparison
    with each other. They are dealt into blocks, the others into blocks of their
    own, and a cell is a pair of blocks with at least one of the others. N-grams
    that occur in the same sets would give the same cells, so one stands for all.
    """
    rows = first.join(known, F.col("digest") == F.col("node"), "left").select(
        "shingle", "digest", F.coalesce("component", "digest").alias("part")
    )
    parts = rows.groupBy("shingle", "part").agg(F.count("*").alias("n"), F.sum(F.xxhash64("digest").cast("decimal(38,0)")).alias("who"))
    mixed = (
        parts.groupBy("shingle")
        .agg(F.sum("n").alias("all"), F.max(F.struct("n", "part")).alias("most"), F.sum("who").alias("who"), F.count("*").alias("parts"))
        .filter(F.col("parts") > 1)
        .groupBy("all", "who")
        .agg(F.min(F.struct("shingle", "most")).alias("one"))
        .select("one.shingle", F.col("one.most.part").alias("main"), F.col("one.most.n").alias("n_main"), (F.col("all") - F.col("one.most.n")).alias("n_rest"))
    )
    others = F.sequence(F.lit(0), _blocks("n_rest") - 1)
    pair = lambda a, b, kind: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), F.lit(kind).alias("kind"))
    of_main = F.transform(others, lambda o: F.struct(o.alias("a"), _block("n_main").alias("b"), F.lit("main").alias("kind")))
    of_rest = F.concat(
        F.transform(F.sequence(F.lit(0), _blocks("n_main") - 1), lambda m: F.struct(_block("n_rest").alias("a"), m.alias("b"), F.lit("main").alias("kind"))),
        F.when(_blocks("n_rest") > 1, F.transform(others, lambda o: pair(o, _block("n_rest"), "rest"))).otherwise(F.array().cast("array<struct<a:int,b:int,kind:string>>")),
    )
    return rows.join(mixed, "shingle").select(
        "digest", "part", "shingle", F.explode(F.when(F.col("part") == F.col("main"), of_main).otherwise(of_rest)).alias("pair")
    ).select("digest", "part", F.struct("shingle", "pair").alias("cell"))


def _in_several(rows: DataFrame) -> DataFrame:
    """``rows`` whose ``shingle`` stands in several, with ``n``, their number, and ``low`` and ``high``, their outermost digests.

    The figures are aggregated before they are moved and then joined, so the rows
    of a very common shingle need not meet in one task.
    """
    figures = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    return rows.join(figures.filter(F.col("n") > 1), "shingle")


def near_duplicates(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``n`` consecutive words are ``percent`` alike.

    Two documents link when their n-grams in common are at least ``percent``
    hundredths of all n-grams of both. Returns one row per row of ``documents``:
    ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the
    smallest ``doc_id`` reachable over links. Words stand between ASCII white
    space, and A-Z count as a-z. A text of fewer than ``n`` words is one n-gram;
    null and empty texts have none and link with nothing. N-grams and sets are
    known by 64-bit hashes.
    """
    described = stored(_describe(documents, n, percent), "sets")
    counted = stored(_counted_shingles(documents, n, percent), "counted-shingles")
    shared = stored(_in_several(counted).filter(F.col("low") != F.col("high")).select("shingle", "digest", "n"), "shared-shingles")
    often = stored(shared.filter(F.col("n") > FREQUENT).groupBy("shingle").agg(F.max("n").alias("n")), "frequent-shingles")
    known = np.array([r["shingle"] for r in most_frequent(often, "n", FREQUENT_KEPT)], np.int64).view(np.uint64)
    frequent = np.sort(known), -np.argsort(known)  # the most frequent come last
    have = shared.distinct().groupBy("digest").agg(F.count("*").alias("have"))
    missing = F.col("counted") - F.coalesce("have", F.lit(0))
    able = (
        described.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("counted").alias("counted"))
        .join(have, "digest", "left")
        .filter(missing <= F.floor(F.col("n_shingles") * (100 - percent) / 100))
        .select("digest", "doc_id", "n_shingles")
    )
    candidates = rows_with(documents.select("doc_id", "text"), able, "doc_id").select("digest", "text", "n_shingles")
    sets = stored(candidates.dropDuplicates(["digest"]), "candidate-sets")
    first = stored(_in_several(stored(_first_shingles(sets, n, percent, frequent), "first-shingles")), "common-first-shingles")
    # Sets linked by any common n-gram are a family. A small family meets in one cell, which settles it.
    # The sets of a large one first meet those of one n-gram each, which settles most groups of copies.
    families = connected_components(first.select(F.col("digest").alias("src"), F.col("low").alias("dst")))
    sizes = families.groupBy("component").agg(F.count("*").alias("family"))
    small = F.col("family") <= CELL_SETS
    first = stored(first.join(families.join(sizes, "component"), F.col("digest") == F.col("node")).drop("node"), "families")
    meeting = first.groupBy("digest", "component", "family").agg(F.min_by(F.struct("shingle", "n"), "place").alias("at"))
    cell = F.when(small, F.struct(F.col("component").alias("of"), F.lit(-1).alias("block"))).otherwise(
        F.struct(F.col("at.shingle").alias("of"), _block("at.n").alias("block"))
    )
    early = stored(_links(meeting.select("digest", F.col("digest").alias("part"), cell.alias("cell")), sets, n, percent, frequent), "links")
    # What is left open is compared among all sets of the family that are of about the same size,
    # or n-gram by n-gram where the family is large and that makes fewer comparisons.
    large = first.filter(~small)
    by_ngram = large.groupBy("component").agg(F.sum(F.col("n") + SENT).alias("comparisons"))
    whole = (F.col("family") <= FAMILY_SETS) | (F.col("comparisons") >= F.col("family") * F.col("family"))
    size = F.log(F.col("n_shingles")) / -math.log(percent / 100) + 1e-9
    bands = F.array_distinct(F.array(F.floor(F.floor(size) / BAND), F.floor((F.floor(size) + 1) / BAND)))
    large = large.join(by_ngram, "component")
    left = (
        large.filter(whole)
        .select("digest", "component")
        .distinct()
        .join(sets.select("digest", "n_shingles"), "digest")
        .select("digest", "component", F.explode(bands).alias("band"))
        .select(F.xxhash64("component", "band").alias("shingle"), "digest")
        .unionByName(large.filter(~whole).select("shingle", "digest").distinct())
    )
    late = _links(_open_cells(left, connected_components(early)), sets, n, percent, frequent)
    groups = connected_components(early.unionByName(late))
    labelled = described.join(groups, F.col("digest") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "digest").alias("label")
    )
    smallest = labelled.filter(F.col("label").isNotNull()).groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "label", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
