"""Texts cut where tokens end, so that what comes again is tokenised once.

Subword tokenizers don't join a word with the white space after it, nor a
letter with the mark after it. A word with the white space before it, or a mark
with what follows it, is called a unit here; its tokens are the same whatever
stands around it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_MARKS = np.isin(np.arange(256), list(b".,;:!?)"))


def units(texts: pa.Array, fold: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """Every text, after a space, cut into units; and where each text's units begin.

    A cut is made before a space or line end that follows a character which is
    no white space of any kind, and before a mark that follows a letter. Where
    bytes leave open what a character is there is no cut. ``fold`` gives a byte
    for each byte, to make units equal that a tokenizer treats alike.
    """
    texts = pc.binary_join_element_wise(" ", texts.fill_null(""), "").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[: bounds[-1]]
    last, second, third = (np.concatenate([np.full(k, 32, np.uint8), raw])[: len(raw)] for k in (1, 2, 3))
    continued = (second >= 0x80) & (second < 0xC0)
    visible = (last > 32) & (last < 127)
    # Beyond ASCII, white space has the first bytes C2, E1, E2 and E3 only.
    visible |= (last >= 0x80) & ((second > 0xC2) | continued & ((third < 0xC0) | (third == 0xE0) | (third > 0xE3)))
    letter = _LETTERS[last] | (second == 0xC3) & (last != 0x97) & (last != 0xB7)
    cut = ((raw == 32) | (raw == 10)) & visible | _MARKS[raw] & letter
    cut[bounds[:-1]] = True
    starts = np.flatnonzero(cut)
    offsets = np.append(starts, len(raw)).astype(np.int64)
    data = texts.buffers()[2] if fold is None else pa.py_buffer(fold[raw])
    cut_up = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), data])
    return cut_up, np.searchsorted(starts, bounds)
