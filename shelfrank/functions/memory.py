"""Release unused memory in Python workers between tasks.

Spark reuses Python workers, and an executor may have several per core. Their allocators retain freed pages, so
the more tasks a job has, the more idle workers stay at the peak memory usage of the largest task they have run.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def hand_back() -> None:
    """Release memory freed by Arrow to the OS, and memory freed by NumPy where libc provides `malloc_trim`."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def handing_back(transform: BatchTransform) -> BatchTransform:
    """Wrap a `mapInArrow` function to release unused memory after it finishes and its arrays are freed."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        hand_back()

    return wrapper
