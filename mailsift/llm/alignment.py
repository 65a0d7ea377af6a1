"""Which tokens of two tokenizers cover the same text, and how common each pair is.

Two tokens are linked where their bytes overlap. No token of either
crosses the ends of a unit (``units``), so each is tokenised and aligned once,
whatever stands around it.

A first pass over the corpus finds all linked pairs of token ids. They get a
minimal perfect hash, which numbers them without gaps, so counts fit into dense
vectors that are added up as a tree. A second pass aligns the documents again
and looks the counts up; a pair's slot also holds the pair itself, to verify it.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.hashing import chunks, mixed, ranges
from mailsift.llm.memo import Memo, kept, tidy
from mailsift.llm.text import stored
from mailsift.llm.token_files import byte_characters, created, opened
from mailsift.llm.units import units
from mailsift.sources.files import new_run_dir

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: How byte-level tokenizers cut text before they merge; for ASCII text.
_PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+")

#: White space or a mark within a token, after what it never follows where text is cut.
_CROSSING = re.compile("[^▁]▁|[A-Za-zÀ-ÖØ-öø-ÿ][.,;:!?)]")

_CHUNK_BYTES = 8 << 20
_SHARDS = 64  # parts of the index, each built by one task
_FAN_IN = 32  # vectors that one task adds up


class Tokenizers:
    """Two tokenizers and what each of their tokens spells."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.first.encode_special_tokens = True
        names = [(self.second.id_to_piece(i), self.second.is_byte(i)) for i in range(self.second.get_piece_size())]
        if any(_CROSSING.search(name) for name, _ in names):
            raise ValueError(f"{pieces} has tokens that cross the ends of words")
        self.characters = byte_characters()
        byte_of = {character: b for b, character in enumerate(self.characters)}
        special = {i: token.content.encode() for i, token in self.first.get_added_tokens_decoder().items()}
        tokens = sorted((i, token) for token, i in self.first.get_vocab().items())
        bytes_a = [special.get(i) or bytes(map(byte_of.__getitem__, token)) for i, token in tokens]
        self.bytes_b = [bytes([int(name[1:-1], 16)]) if is_byte else name.replace("▁", " ").encode() for name, is_byte in names]
        self.size_a, self.size_b = (np.array(list(map(len, spelled))) for spelled in (bytes_a, self.bytes_b))
        self._before = len(self.second.encode("x"))
        self._known: dict[bytes, bytes] = {}
        self.spelled = Memo(self._spelled, 150_000)

    def _first_ids(self, unit: bytes) -> list[int]:
        """Letters are merged together, so for them the pattern can be left out."""
        merge = self.first.model.tokenize
        spaced = unit[:1] == b" "
        bare = unit[spaced:]
        if bare.isalpha():  # ASCII letters stand for themselves
            return [token.id for token in merge("Ġ" * spaced + bare.decode())]
        text = unit.decode()
        if text[spaced:].isalpha():
            return [token.id for token in merge("".join([self.characters[b] for b in unit]))]
        if text.isascii() and text.replace("\n", "").isprintable():
            return [t.id for piece in _PIECES.findall(text) for t in merge(piece.replace(" ", "Ġ").replace("\n", "Ċ"))]
        return self.first.encode(text, add_special_tokens=False).ids

    def encode(self, units: list[bytes]) -> list[bytes]:
        """Tokens of every unit as 32-bit numbers: how many the first kind has, then both kinds'.

        Byte-level tokens spell any text. A unit that the others don't spell has no tokens.
        """
        known = self._known
        if len(known) > 500_000:
            known.clear()
        new = [unit for unit in units if unit not in known]
        # A space is put before a text; after a letter a unit's own white space stays as it is.
        seconds = self.second.encode(["x" + unit.decode() for unit in new], num_threads=1)
        for unit, b in zip(new, seconds):
            b = b[self._before :]
            if b"".join([self.bytes_b[i] for i in b]) == unit:
                a = self._first_ids(unit)
                known[unit] = array("I", [len(a), *a, *b]).tobytes()
            else:
                known[unit] = bytes(4)
        return [known[unit] for unit in units]

    def _spelled(self, tokens: bytes) -> bytes:
        n, *both = array("I", tokens)
        return spelled_groups(both[:n], both[n:], self.size_a, self.size_b)


class Aligned(NamedTuple):
    """Texts as numbers of their distinct units, which are aligned."""

    tokens: list[bytes]  # of every distinct unit
    n_a: np.ndarray
    n_b: np.ndarray
    index: np.ndarray  # units of all texts
    starts: np.ndarray  # where each text's units begin
    whole: np.ndarray  # whether a text has tokens: it is not empty, and all of its units have some
    pairs: np.ndarray  # links of all distinct units, both ids in one number
    links: np.ndarray  # number of links of every distinct unit
    groups: np.ndarray  # number of its groups


def aligned(texts: pa.Array, tokenizers: Tokenizers) -> Aligned:
    """Alignment of ``texts``: wherever a token of either kind ends, a link ends; where both end, a group."""
    cut_up, starts = units(texts)
    words = cut_up.dictionary_encode()
    index = words.indices.to_numpy().astype(np.int64)
    tokens = tokenizers.encode(words.dictionary.to_pylist())
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
    flat, first = np.frombuffer(b"".join(tokens), np.uint32).astype(np.int64), np.cumsum(sizes) - sizes
    n_a = flat[first]
    n_b = sizes - 1 - n_a
    a, b = flat[ranges(first + 1, n_a)], flat[ranges(first + 1 + n_a, n_b)]
    ends_a, ends_b = np.cumsum(tokenizers.size_a[a]), np.cumsum(tokenizers.size_b[b])
    link_ends = _distinct(np.concatenate([ends_a, ends_b]))
    pairs = a[np.searchsorted(ends_a, link_ends)] << 32 | b[np.searchsorted(ends_b, link_ends)]
    both = ends_a[ends_b[np.searchsorted(ends_b, ends_a)] == ends_a]
    filled = n_a > 0
    unit_ends = np.cumsum(np.where(filled, pc.binary_length(words.dictionary).to_numpy(), 0))
    links, groups = (np.diff(np.searchsorted(ends, unit_ends, side="right"), prepend=0) for ends in (link_ends, both))
    whole = (pc.binary_length(texts).fill_null(0).to_numpy() > 0) & np.logical_and.reduceat(filled[index], starts[:-1])
    return Aligned(tokens, n_a, n_b, index, starts[:-1], whole, pairs, links, groups)


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """Sorted ``numbers`` without repeats."""
    numbers = np.sort(numbers)
    return numbers[np.diff(numbers, prepend=numbers[:1] - 1) > 0]


def spelled_groups(a: list[int], b: list[int], size_a: np.ndarray, size_b: np.ndarray) -> bytes:
    """The groups of one unit as text."""
    if len(a) == 1 or len(b) == 1:
        return f"{','.join(map(str, a))}|{','.join(map(str, b))}".encode()
    groups, i, j, end_a, end_b = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if end_a == end_b and groups[-1][0]:
            groups.append(([], []))
        if end_a <= end_b:
            groups[-1][0].append(str(a[i]))
            end_a, i = end_a + size_a[a[i]], i + 1
        else:
            groups[-1][1].append(str(b[j]))
            end_b, j = end_b + size_b[b[j]], j + 1
    return ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups).encode()


def _document_counts(chunk: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a chunk, and how many of its texts hold each."""
    pairs = _distinct(chunk.pairs)
    number = np.searchsorted(pairs, chunk.pairs)
    text_of_unit = np.repeat(np.arange(len(chunk.starts)), np.diff(np.append(chunk.starts, len(chunk.index))))
    used = _distinct((text_of_unit * len(chunk.tokens) + chunk.index)[chunk.whole[text_of_unit]])
    text, unit = np.divmod(used, len(chunk.tokens))
    links, first = chunk.links, np.cumsum(chunk.links) - chunk.links
    linked = np.repeat(text, links[unit]) * len(pairs) + number[ranges(first[unit], links[unit])]
    counts = np.bincount(_distinct(linked) % max(len(pairs), 1), minlength=len(pairs))
    return pairs[counts > 0], counts[counts > 0]


class Tally:
    """Counts of pairs, put together from time to time so that each pair is held about once."""

    def __init__(self):
        self.parts, self.waiting = [], 0

    def add(self, pairs: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((pairs, counts))
        self.waiting += len(pairs)
        if self.waiting > max(4_000_000, 2 * len(self.parts[0][0])):
            self.parts, self.waiting = [self.total()], 0

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        pairs, counts = (np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*self.parts)) if self.parts else np.zeros((2, 0), np.int64)
        distinct = _distinct(pairs)
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, np.searchsorted(distinct, pairs), counts)
        return distinct, totals


def shard(first, second):
    """Part of the index that a pair belongs to, for arrays as for columns."""
    return (first * 31 + second) % _SHARDS


def _places(pairs: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mixed(pairs.astype(np.uint64) ^ seed) % np.uint64(size)).astype(np.int64)


def perfect_hash(pairs: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """``pairs`` (distinct) in the order of their slots, and the tables that lead to these.

    Every table has two places for each pair that is left. Pairs that are alone
    at their place get the next slots, written there; the others go on to the
    next table.
    """
    slots, tables, used = [pairs[:0]], [], 0
    while len(pairs):
        size = 2 * len(pairs)
        places = _places(pairs, len(tables), size)
        alone = (np.bincount(places, minlength=size) == 1)[places]
        table = np.full(size, -1, np.int32)
        table[places[alone]] = used + np.arange(alone.sum())
        slots.append(pairs[alone])
        tables.append(table)
        used += len(slots[-1])
        pairs = pairs[~alone]
    return np.concatenate(slots), tables


def slots_of(wanted: np.ndarray, pairs: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """Slots of the ``wanted`` pairs; -1 for those that have none."""
    found, left = np.full(len(wanted), -1), np.arange(len(wanted))
    for level, table in enumerate(tables):
        slot = table[_places(wanted[left], level, len(table))]
        known = slot >= 0
        right = pairs[slot[known]] == wanted[left[known]]
        found[left[known][right]] = slot[known][right]
        left = left[~known]
    return found


class PairIndex:
    """Perfect hash of all pairs, memory-mapped from one file per shard."""

    def __init__(self, files: dict[int, str]):
        self.shards, self.bases, self.size = {}, {}, 0
        for k, file in sorted(files.items()):
            with opened(file) as f:
                read = lambda n, kind: np.frombuffer(f.read_buffer(int(n) * np.dtype(kind).itemsize), kind)
                n_pairs, n_tables = read(2, "<i8")
                sizes = read(n_tables, "<i8")
                self.shards[k] = read(n_pairs, "<i8"), [read(size, "<i4") for size in sizes]
            self.bases[k] = self.size
            self.size += int(n_pairs)

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        """Numbers of ``pairs``, without gaps; -1 for one that is not in the index."""
        found = np.full(len(pairs), -1)
        shards = shard(pairs >> 32, pairs & 0xFFFFFFFF)
        for k, (known, tables) in self.shards.items():
            own = np.flatnonzero(shards == k)
            slots = slots_of(pairs[own], known, tables)
            found[own] = np.where(slots < 0, -1, slots + self.bases[k])
        return found

    def divided(self, numbers: np.ndarray) -> dict[int, np.ndarray]:
        """A vector with a number for every pair, by shard."""
        return {k: numbers[base : base + len(self.shards[k][0])] for k, base in self.bases.items()}


def _write_index(pairs: DataFrame, folder: str) -> dict[int, str]:
    """Writes the perfect hash of the distinct ``pair`` values to ``folder``; the file of each shard."""

    def write(key: tuple, rows: pa.Table) -> pa.Table:
        file = f"{folder}/{uuid.uuid4().hex}.pairs"
        known, tables = perfect_hash(rows["pair"].to_numpy())
        with created(file) as f:
            f.write(np.array([len(known), len(tables), *map(len, tables)], "<i8").tobytes())
            f.write(known.astype("<i8").tobytes())
            for table in tables:
                f.write(table.astype("<i4").tobytes())
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "file": [file]})

    low = F.col("pair").bitwiseAND(0xFFFFFFFF)
    rows = pairs.groupBy(shard(F.shiftright("pair", 32), low).alias("shard")).applyInArrow(write, "shard long, file string")
    return {row["shard"]: row["file"] for row in rows.collect()}


def _summed(tallies: DataFrame, index: dict[int, str]) -> DataFrame:
    """Counts of all pairs, a dense vector (``counts``) for every ``shard``.

    Each task adds its tallies to one vector; the vectors are then added up as a tree.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, part = PairIndex(index), TaskContext.get().partitionId()
        vector = np.zeros(number.size, np.int64)
        for batch in batches:
            for pairs, counts in zip(batch["pairs"], batch["counts"]):
                vector[number(pairs.values.to_numpy())] += counts.values.to_numpy()
        for k, counts in number.divided(vector).items():
            yield pa.RecordBatch.from_pydict({"shard": [k], "part": pa.array([part], pa.int64()), "counts": [counts.tobytes()]})

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_buffer(), np.int64) for counts in rows["counts"])
        return pa.table({"shard": [key[0].as_py()], "part": [key[1].as_py()], "counts": [total.tobytes()]})

    kind = "shard long, part long, counts binary"
    vectors, parts = tallies.mapInArrow(fill, kind), tallies.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // _FAN_IN)
        vectors = vectors.groupBy("shard", (F.col("part") % parts).alias("sum")).applyInArrow(add, kind)
    return vectors


def _write_counts(vectors: DataFrame, index: dict[int, str], folder: str) -> tuple[dict[int, str], np.ndarray]:
    """Writes the counts to ``folder``; the file of each shard, and the highest count of every first id."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, counts in zip(batch["shard"].to_pylist(), batch["counts"]):
                file = f"{folder}/{uuid.uuid4().hex}.counts"
                with created(file) as f:
                    f.write(counts.as_buffer())
                counts = np.frombuffer(counts.as_buffer(), np.int64)
                highest = _highest(PairIndex({k: index[k]}).shards[k][0] >> 32, counts)
                yield pa.RecordBatch.from_pydict({"shard": [k], "file": [file], "highest": [highest]})

    rows = vectors.mapInArrow(write, "shard long, file string, highest array<long>").collect()
    highest = np.zeros(max((len(row["highest"]) for row in rows), default=0), np.int64)
    for row in rows:
        np.maximum(highest[: len(row["highest"])], row["highest"], out=highest[: len(row["highest"])])
    return {row["shard"]: row["file"] for row in rows}, highest


def _highest(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    highest = np.zeros(ids.max() + 1, np.int64)
    np.maximum.at(highest, ids, counts)
    return highest


def align(documents: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover every text of ``documents`` (``doc_id``, ``text``).

    The first is a byte-level one, the second a SentencePiece model; their paths
    default to files in the folder ``TOKENIZER_DIR``. A text is read with a
    space before it. Tokens are linked where their bytes overlap, and a link's
    count is the number of documents in which its two ids are linked. Returned
    are ``n_a`` and ``n_b`` tokens; ``groups``, the token ids between places
    where tokens of both end (``a1,a2|b1;a3|b2,b3``), and their number;
    ``n_links``; ``n_best``, links that are their first id's most common, ties
    included; and ``count_sum`` over the links.

    A text that is null or empty, or that its tokens don't spell out exactly,
    has no tokens: its numbers are 0 and ``groups`` is empty.
    """
    paths = [path or os.path.join(os.environ["TOKENIZER_DIR"], name) for path, name in ((byte_level, BYTE_LEVEL_FILE), (pieces, PIECE_FILE))]
    folder = new_run_dir(documents.sparkSession, "pairs")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, found = kept(("aligned", *paths), lambda: Tokenizers(*paths)), Tally()
        for batch in batches:
            for a, b in chunks(batch["text"], _CHUNK_BYTES):
                found.add(*_document_counts(aligned(batch["text"][a:b], tokenizers)))
        pairs, counts = found.total()
        if len(pairs):
            yield pa.RecordBatch.from_pydict({"pairs": [pairs], "counts": [counts]})

    tallies = stored(documents.select("text").mapInArrow(tidy(tally), "pairs array<long>, counts array<long>"), "tallies")
    index = _write_index(tallies.select(F.explode("pairs").alias("pair")).distinct(), folder)
    count_files, highest = _write_counts(_summed(tallies, index), index, folder)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, number = kept(("aligned", *paths), lambda: Tokenizers(*paths)), PairIndex(index)
        counts_of = {k: np.frombuffer(opened(file).read_buffer(), np.int64) for k, file in count_files.items()}
        all_counts = np.concatenate([*(counts_of[k] for k in number.bases), np.zeros(1, np.int64)])  # the last is for unknown pairs
        for batch in batches:
            for start, stop in chunks(batch["text"], _CHUNK_BYTES):
                chunk = aligned(batch["text"][start:stop], tokenizers)
                pairs = _distinct(chunk.pairs)
                counts = all_counts[number(pairs)]
                best = counts == np.append(highest, np.zeros(len(tokenizers.size_a), np.int64))[pairs >> 32]
                which = np.searchsorted(pairs, chunk.pairs)
                edges = np.append(0, np.cumsum(chunk.links))
                summed = lambda numbers: np.diff(np.append(0, np.cumsum(numbers[which]))[edges])
                of_unit = (chunk.n_a, chunk.n_b, chunk.groups, chunk.links, summed(best), summed(counts))
                columns = [np.where(chunk.whole, np.add.reduceat(values[chunk.index], chunk.starts), 0) for values in of_unit]
                spelled = np.array([tokenizers.spelled[unit] for unit in chunk.tokens], object)[chunk.index]
                edges = [*chunk.starts, len(spelled)]
                groups = [b";".join(spelled[a:b]).decode() if whole else "" for a, b, whole in zip(edges, edges[1:], chunk.whole)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][start:stop], *map(pa.array, columns), pa.array(groups)], [*NAMES, "groups"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{name} long" for name in NAMES[1:])
    return documents.select("doc_id", "text").mapInArrow(tidy(look_up), f"doc_id {kind}, {columns}, groups string")


NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
