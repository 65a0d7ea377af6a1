"""Corpora as flat files of token ids, to be memory-mapped by training jobs.

A corpus is one long row of tokens in the order of document ids, each document
closed by an end token. It lies in several files, one for each range of ids:

- ``<name>.tokens``: token ids, unsigned, 16 bits wide if the vocabulary allows, else 32;
- ``<name>.offsets``: where each document begins in this file, 64 bits;
- ``<name>.documents``: the ids of the documents, 64 bits.

All numbers are little-endian. A file's place in the whole corpus is its base,
the number of tokens in the files before it.
"""

from __future__ import annotations

import json
import os
import unicodedata
import uuid
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm.hashing import chunks, ranges
from mailsift.llm.memo import kept
from mailsift.llm.units import units

DEFAULT_FILE = "word_bpe_49k.json"

#: Stands for a null document id in the files.
NO_ID = np.iinfo(np.int64).min

#: ASCII letters in lower case, and spaces for line ends.
_FOLDED = np.frombuffer(bytes(range(256)).lower().replace(b"\n", b" "), np.uint8)

_CHUNK_BYTES = 16 << 20


class WordTokens:
    """Token ids of words, as bytes of 32-bit numbers; a word that comes again is looked up."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _lower_cases(json.loads(self.tokenizer.to_str()))
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.characters = byte_characters()
        self.known: dict[bytes, bytes] = {}

    def fold(self, texts: pa.Array) -> np.ndarray | None:
        """Bytes that make equal what the tokenizer treats alike, unless ``texts`` may hold special tokens."""
        data = texts.cast(pa.large_binary()).buffers()[2]
        lower = data.to_pybytes().lower() if data else b""
        return _FOLDED if self.letters and not any(token in lower for token in self.special) else None

    def __call__(self, words: list[bytes]) -> list[bytes]:
        known = self.known
        if len(known) > 700_000:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = array("I", self._encode(word)).tobytes()
        return [known[word] for word in words]

    def _encode(self, word: bytes) -> list[int]:
        """Letters are merged as one piece, so for them most steps of the tokenizer can be left out."""
        bare = word.removeprefix(b" ")
        merge = self.tokenizer.model.tokenize
        if self.letters and bare.isalpha() and bare.islower():
            return [token.id for token in merge(bare.decode())]
        text = word.decode()
        lower = unicodedata.normalize("NFC", text.removeprefix(" ")).lower()
        if self.letters and lower.isalpha() and "Σ" not in text:
            return [token.id for token in merge("".join(map(self.characters.__getitem__, lower.encode())))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _lower_cases(definition: dict) -> bool:
    """Whether the tokenizer changes letters only to lower case, and merges neighbouring ones together."""
    steps = lambda part, key: [step["type"] for step in (part or {}).get(key, [])]
    return (
        steps(definition["normalizer"], "normalizers") == ["NFC", "Replace", "Lowercase"]
        and steps(definition["pre_tokenizer"], "pretokenizers") == ["Split", "ByteLevel"]
        and r"[\p{L}]+" in definition["pre_tokenizer"]["pretokenizers"][0]["pattern"].get("Regex", "")
    )


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level tokens."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


def encode_texts(texts: pa.Array, encode: WordTokens, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all ``texts``, each closed by ``end``, and each text's number of tokens."""
    cut_up, first = units(texts, encode.fold(texts))
    words = cut_up.dictionary_encode()
    index = words.indices.to_numpy()
    ids = encode(words.dictionary.to_pylist())
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    pool = np.frombuffer(b"".join(ids), np.uint32)
    word_sizes = sizes[index]
    text_of_word = np.repeat(np.arange(len(texts)), np.diff(first))
    starts = np.cumsum(word_sizes) - word_sizes + text_of_word  # an end token for every text before
    lengths = np.add.reduceat(word_sizes, first[:-1]) + 1
    tokens = np.full(lengths.sum(), end, np.uint32)
    tokens[ranges(starts, word_sizes)] = pool[ranges((np.cumsum(sizes) - sizes)[index], word_sizes)]
    return tokens, lengths


def write_tokens(documents: DataFrame, folder: str, tokenizer: str | None = None, end: int = 2) -> DataFrame:
    """Writes ``documents`` (``doc_id``, ``text``) as token files to ``folder`` and returns their list.

    The list has ``file`` (its path without ending), ``base``, ``n_documents``
    and ``n_tokens``; it is also kept in the folder as ``files.parquet``. Null
    and empty texts have only their end token. Documents stand in ascending
    order of ``doc_id``, null first; those with equal ids in any order.
    ``tokenizer`` is the path of a tokenizer whose tokens never cross white
    space, by default one in the folder ``TOKENIZER_DIR``. Files that a lost
    task left unfinished aren't on the list.
    """
    from tokenizers import Tokenizer

    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    width = "<u2" if max(end, Tokenizer.from_file(path).get_vocab_size() - 1) < 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        file, n_documents, n_tokens = f"{folder}/{partition:06d}-{uuid.uuid4().hex}", 0, 0
        encode, outputs = None, []
        for batch in batches:
            for a, b in chunks(batch["text"], _CHUNK_BYTES):
                if not outputs:
                    encode = kept(("words", path), lambda: WordTokens(path))
                    outputs = [created(f"{file}.{kind}") for kind in ("tokens", "offsets", "documents")]
                tokens, lengths = encode_texts(batch["text"][a:b], encode, end)
                offsets = n_tokens + np.cumsum(lengths) - lengths
                ids = batch["doc_id"][a:b].cast(pa.int64()).fill_null(NO_ID).to_numpy()
                for output, numbers in zip(outputs, (tokens.astype(width), offsets.astype("<i8"), ids.astype("<i8"))):
                    output.write(numbers.tobytes())
                n_documents, n_tokens = n_documents + b - a, n_tokens + len(tokens)
        for output in outputs:
            output.close()
        if outputs:
            yield pa.RecordBatch.from_pydict({"part": [partition], "file": [file], "n_documents": [n_documents], "n_tokens": [n_tokens]})

    # The text's hash deals out documents without an id.
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(write, "part long, file string, n_documents long, n_tokens long")
    files = sorted(written.collect())  # sorting in Spark would write the files twice
    bases = accumulate((f["n_tokens"] for f in files), initial=0)
    rows = [(f["file"], base, f["n_documents"], f["n_tokens"]) for f, base in zip(files, bases)]
    listed = documents.sparkSession.createDataFrame(rows, "file string, base long, n_documents long, n_tokens long")
    listed.write.parquet(f"{folder}/files.parquet")
    return listed


def created(path: str) -> pa.NativeFile:
    system, place = pa.fs.FileSystem.from_uri(path)
    system.create_dir(os.path.dirname(place), recursive=True)
    return system.open_output_stream(place)


def opened(path: str) -> pa.NativeFile:
    """The file, memory-mapped where the file system is mounted, else read piece by piece."""
    system, place = pa.fs.FileSystem.from_uri(path)
    return pa.memory_map(place) if isinstance(system, pa.fs.LocalFileSystem) else system.open_input_file(place)


def documents_in(file: str, n_documents: int, n_tokens: int) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Id, offset and tokens of every document in a token file."""
    with opened(f"{file}.tokens") as tokens, opened(f"{file}.offsets") as offsets, opened(f"{file}.documents") as ids:
        width = np.dtype(f"<u{tokens.size() // n_tokens}")
        offsets, ids = (np.frombuffer(f.read_buffer(), "<i8") for f in (offsets, ids))
        for k in range(n_documents):
            stop = offsets[k + 1] if k + 1 < n_documents else n_tokens
            found = np.frombuffer(tokens.read_buffer(int(stop - offsets[k]) * width.itemsize), width)
            yield None if ids[k] == NO_ID else int(ids[k]), int(offsets[k]), found


def read_tokens(spark: SparkSession, folder: str, summary: Callable[[np.ndarray], int], kind: str = "long") -> DataFrame:
    """``doc_id``, ``start`` in the whole corpus, ``n_tokens`` and ``summary`` of the tokens of every document in ``folder``."""
    files = spark.read.parquet(f"{folder}/files.parquet")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for f in batch.to_pylist():
                rows = [(i, f["base"] + start, len(t), summary(t)) for i, start, t in documents_in(f["file"], f["n_documents"], f["n_tokens"])]
                for k in range(0, len(rows), 10_000):
                    yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "start", "n_tokens", "summary"), zip(*rows[k : k + 10_000]))))

    return files.repartition(max(files.count(), 1)).mapInArrow(read, f"doc_id long, start long, n_tokens long, summary {kind}")
