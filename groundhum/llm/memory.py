"""Memory of Python workers, which serve many tasks one after the other."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def give_back() -> None:
    """Returns freed memory to the system, where the C library can; otherwise a worker keeps its highest use."""
    pa.default_memory_pool().release_unused()
    library = ctypes.CDLL(None)
    if hasattr(library, "malloc_trim"):
        library.malloc_trim(0)
