"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by Lloyd's method. Every block of vectors is first
arranged in cover trees, one for each part, in which a subtree lies within a
known radius of its top. A round then assigns whole subtrees: where one entry
is nearest for all points within the radius, by the triangle inequality, the
subtree goes there at once, with its sum read off cumulative sums. Only the
other subtrees are opened, down to single points, which are compared exactly.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.hashing import ranges
from mailsift.llm.text import stored

#: Components are whole numbers up to this size, so sums of squares fit 64 bits.
LARGEST = 1 << 27


class CoverTree(NamedTuple):
    """Distinct points in such an order that each subtree is a range that begins with its top."""

    points: np.ndarray
    counts: np.ndarray  # how many rows hold each point
    place: np.ndarray  # each row's point
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # first point, end and radius of the subtrees


def cover_tree(rows: np.ndarray) -> CoverTree:
    """Cover tree of the distinct ``rows``.

    The tops of a subtree's children are more than half its radius apart, and
    every point is within that distance of its top. All subtrees of a level
    are divided together, a child of each at a time.
    """
    points, place, counts = np.unique(rows, axis=0, return_inverse=True, return_counts=True)
    exact = points.astype(np.float64)
    order = np.arange(len(points))
    starts, ends = np.array([0]), np.array([len(points)])
    radii = np.sqrt(((exact - exact[0]) ** 2).sum(axis=1).max(keepdims=True))
    levels = [(starts, ends, radii)]
    while (radii > 0).any():
        wide = radii > 0
        starts, sizes, limits = starts[wide], (ends - starts)[wide], radii[wide] ** 2 / 4
        where = ranges(starts, sizes)
        members, group = order[where], np.repeat(np.arange(len(starts)), sizes)
        child, distance = np.empty(len(members), np.int64), np.empty(len(members))
        left, owners, found = np.arange(len(members)), [], 0
        while len(left):
            own = group[left]
            first = np.r_[True, own[1:] != own[:-1]]
            which = np.cumsum(first) - 1
            apart = exact[members[left]] - exact[members[left[first]]][which]
            squares = np.einsum("ij,ij->i", apart, apart)
            near = squares <= limits[own]
            child[left[near]], distance[left[near]] = found + which[near], squares[near]
            owners.append(own[first])
            found += len(owners[-1])
            left = left[~near]
        # Children of the same subtree stand together; a top stays before its points.
        rank = np.empty(found, np.int64)
        rank[np.argsort(np.concatenate(owners), kind="stable")] = np.arange(found)
        child = rank[child]
        sorting = np.argsort(child, kind="stable")
        order[where] = members[sorting]
        sizes = np.bincount(child, minlength=found)
        begins = np.cumsum(sizes) - sizes
        starts, radii = where[begins], np.sqrt(np.maximum.reduceat(distance[sorting], begins))
        ends = starts + sizes
        levels.append((starts, ends, radii))
    rank = np.empty(len(points), np.int64)
    rank[order] = np.arange(len(points))
    narrow = [(a.astype(np.int32), b.astype(np.int32), r) for a, b, r in levels]
    return CoverTree(points[order].astype(np.int32), counts[order].astype(np.int32), rank[place.ravel()].astype(np.int32), narrow)


def nearest(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Every point's nearest entry, the first of equally near ones, and the subtrees that were assigned whole.

    The subtrees come as first points, ends and entries.
    """
    distinct, numbers = np.unique(entries, axis=0, return_index=True)
    by_number = np.argsort(numbers)
    distinct, numbers = distinct[by_number], numbers[by_number]
    chosen, whole = np.full(len(tree.points), -1), []
    for starts, ends, radii in tree.levels:
        open_ = chosen[starts] < 0
        starts, ends, radii = starts[open_], ends[open_], radii[open_]
        tops = tree.points[starts].astype(np.int64)
        squares = np.zeros((len(tops), len(distinct)), np.int64)
        for k in range(tops.shape[1]):
            squares += (tops[:, k, None] - distinct[None, :, k]) ** 2
        best = squares.argmin(axis=1)
        row = np.arange(len(best))
        closest = squares[row, best]
        squares[row, best] = np.iinfo(np.int64).max
        # The margin covers rounding; a single point has no radius and needs none.
        sure = (radii == 0) | (np.sqrt(squares.min(axis=1)) > (np.sqrt(closest) + 2 * radii) * (1 + 1e-9))
        starts, ends, best = starts[sure], ends[sure], numbers[best[sure]]
        sizes = ends - starts
        chosen[ranges(starts, sizes)] = np.repeat(best, sizes)
        whole.append((starts, ends, best))
    return chosen, whole


def entry_sums(tree: CoverTree, entries: np.ndarray) -> np.ndarray:
    """For each entry the componentwise sum of its rows, then their number."""
    rows = np.column_stack([tree.points.astype(np.int64), np.ones(len(tree.points), np.int64)]) * tree.counts[:, None]
    before = np.vstack([np.zeros_like(rows[:1]), np.cumsum(rows, axis=0)])
    totals = np.zeros((len(entries), rows.shape[1]), np.int64)
    for starts, ends, best in nearest(tree, entries)[1]:
        np.add.at(totals, best, before[ends] - before[starts])
    return totals


def _whole_numbers(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Rows of ``width`` whole numbers: components times ``scale``, rounded down, then zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.repeat(np.arange(len(rows)), sizes), ranges(np.zeros(len(sizes), np.int64), sizes)] = np.clip(np.floor(values * scale), -LARGEST, LARGEST)
    return rows


def planted(vectors: DataFrame, parts: int, width: int, scale: int) -> DataFrame:
    """Blocks of ``vectors`` as cover trees, one row a block, with the ids and labels of its rows."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _whole_numbers(batch["embedding"], width, scale)
                trees = [pickle.dumps(tuple(cover_tree(part))) for part in np.split(rows, parts, axis=1)]
                yield pa.RecordBatch.from_pydict({"ids": [batch["vec_id"]], "labels": [batch["label"]], "trees": [trees]}, schema=schema)

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    spark_schema = f"ids array<{kinds['vec_id']}>, labels array<{kinds['label']}>, trees array<binary>"
    schema = vectors.sparkSession.createDataFrame([], spark_schema).toArrow().schema
    return vectors.select("vec_id", "label", "embedding").mapInArrow(plant, spark_schema)


def next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """``codebooks`` after a round: every entry becomes the mean of its parts, rounded down.

    An entry that is nearest to none stays. Each task sends one sum per
    component of an entry, however many vectors it holds.
    """
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for part, tree in enumerate(trees):
                    totals[part] += entry_sums(CoverTree(*pickle.loads(tree.as_py())), codebooks[part])
        yield pa.RecordBatch.from_pydict({"slot": np.arange(totals.size), "total": totals.ravel()})

    sums = blocks.select("trees").mapInArrow(add_up, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total"))
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for row in sums.collect():
        totals[row["slot"]] = row["total"]
    totals = totals.reshape(parts, entries, width + 1)
    number = totals[:, :, -1:]
    return np.where(number > 0, totals[:, :, :-1] // np.maximum(number, 1), codebooks)


def encoded(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of every vector in ``blocks``."""
    kinds = {f.name: f.dataType.elementType.simpleString() for f in blocks.schema if f.name != "trees"}
    hex_pairs = np.array([f"{k:02x}" for k in range(256)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, trees in zip(batch["ids"], batch["labels"], batch["trees"]):
                codes, errors = np.full(len(ids), ""), np.zeros(len(ids), np.int64)
                for part, packed in enumerate(trees):
                    tree = CoverTree(*pickle.loads(packed.as_py()))
                    chosen, _ = nearest(tree, codebooks[part])
                    apart = tree.points - codebooks[part][chosen]
                    codes = np.char.add(codes, hex_pairs[chosen][tree.place])
                    errors += (apart**2).sum(axis=1)[tree.place]
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, pa.array(codes), pa.array(errors)], ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(encode, f"vec_id {kinds['ids']}, label {kinds['labels']}, code string, error long")


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (parts x entries x components) that they refer to.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``. Components are
    taken times ``scale`` and rounded down. A part's codebook starts as that
    part of the vectors with the smallest ids; of an id that is repeated, the
    smallest vector counts, and null ids come last. The codes hold two
    hexadecimal digits a part, so there can be 256 entries.

    Vectors that are null or hold null or infinite components or NaN are left
    out. One that is shorter than the longest, or whose length ``parts`` does
    not divide, counts as filled up with zeros. Components beyond 2**27 after
    scaling count as that number.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = embeddings.filter(F.col("embedding").isNotNull() & finite)
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-longest // parts) * parts
    ids = [r[0] for r in vectors.select("vec_id").distinct().orderBy(F.col("vec_id").asc_nulls_last()).limit(entries).collect()]
    is_first = F.col("vec_id").isin([i for i in ids if i is not None])
    firsts = vectors.filter(is_first | F.col("vec_id").isNull() if None in ids else is_first).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    start = firsts.orderBy(F.col("vec_id").asc_nulls_last()).select("embedding").toArrow()["embedding"].combine_chunks()
    codebooks = _whole_numbers(start, width, scale).reshape(len(start), parts, width // parts).transpose(1, 0, 2)
    blocks = stored(planted(vectors, parts, width, scale), "vector-blocks")
    for _ in range(rounds if len(start) else 0):
        codebooks = next_codebooks(blocks, codebooks)
    return encoded(blocks, codebooks), codebooks
