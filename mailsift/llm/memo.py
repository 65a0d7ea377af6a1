"""A function's results by argument, for words that come again and again."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from types import ModuleType

import pyarrow as pa


class Memo(dict):
    """``memo[x]`` is ``function(x)``, computed when first asked for.

    It forgets everything when it holds ``limit`` results and never keeps those
    of very long words, so its memory is bounded whatever the vocabulary;
    forgetting only costs time.
    """

    def __init__(self, function: Callable, limit: int = 500_000):
        super().__init__()
        self._function, self._limit = function, limit

    def __missing__(self, key: str):
        if len(key) > 100:
            return self._function(key)
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._function(key)
        return value


def kept(key: tuple, make: Callable):
    """``make()``, or what it made for ``key`` in an earlier task of the same worker process.

    For vocabularies and what has been looked up in them, which take longer to
    load than many tasks last.
    """
    home = sys.modules.setdefault("mailsift_worker_state", ModuleType("mailsift_worker_state"))
    if key not in home.__dict__:
        home.__dict__[key] = make()
    return home.__dict__[key]


def tidy(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``function`` over the batches of a task, after which its memory goes back to the system.

    A worker process lives on after its task, and would else keep all that it
    once needed while other tasks run beside it.
    """

    def run(batches: Iterator) -> Iterator:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
        if trim:
            trim(0)

    return run
