"""Reduce the memory footprint of Python workers, which outlive tasks and share executor memory."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa


@contextmanager
def shared_heap(trim: bool = True) -> Iterator[None]:
    """Switch Arrow to the system allocator so Arrow and NumPy can reuse each other's freed memory.

    If ``trim`` is set, release unused memory to the OS on exit where the C library supports it.
    """
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        # PyArrow only releases memory from the current default pool.
        for pool in (pa.system_memory_pool(), original_pool):
            pa.set_memory_pool(pool)
            if trim:
                pool.release_unused()
