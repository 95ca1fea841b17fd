"""Tests that tasks share one heap between Arrow and NumPy and restore the worker's memory pool."""

import pyarrow as pa
import pytest

from linkloom.llm.heap import shared_heap


@pytest.mark.parametrize("trim", [True, False])
def test_arrays_remain_valid_after_context_exit(trim):
    with shared_heap(trim):
        assert pa.default_memory_pool().backend_name == "system"
        values = pa.array(range(100_000))
    assert values.to_pylist() == list(range(100_000))


def test_memory_pool_is_restored_on_exception():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(ValueError), shared_heap():
        raise ValueError
    assert pa.default_memory_pool().backend_name == original_backend
