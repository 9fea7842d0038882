"""Utilities for reducing the memory footprint of Python workers between tasks."""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Release freed memory to the operating system.

    Arrow and the C allocator retain it for reuse, so idle workers would otherwise stay at their peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
