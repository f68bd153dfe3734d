"""Tests for Python worker memory usage, using synthetic rows."""

from __future__ import annotations

from unittest.mock import Mock

import pyarrow as pa

from starmart.llm.batches import chunks
from starmart.llm.voronoi import _iter_regions


def test_unused_memory_is_released_before_and_after_reading_batches(monkeypatch):
    pools = {name: Mock() for name in ("default_memory_pool", "system_memory_pool")}
    for name, pool in pools.items():
        monkeypatch.setattr(pa, name, Mock(return_value=pool))
    batches = chunks([pa.record_batch({"text": ["a", "b"]})], limit=1)
    assert next(batches).to_pydict() == {"text": ["a"]}
    assert [pool.release_unused.call_count for pool in pools.values()] == [1, 1]
    assert [batch.to_pydict() for batch in batches] == [{"text": ["b"]}]
    assert [pool.release_unused.call_count for pool in pools.values()] == [2, 2]


def test_iter_regions_yields_region_pivots_without_per_row_copies():
    regions = [2, 1] * 500
    batch = pa.record_batch(
        {"region": regions, "pivots": [[[n] * 500] for n in regions]}
    )
    baseline_bytes = pa.total_allocated_bytes()
    actual = []
    for rows, pivots in _iter_regions(batch):
        assert pa.total_allocated_bytes() - baseline_bytes < batch.nbytes / 10
        actual.append((rows.to_pydict(), pivots.to_pylist()))
    assert actual == [({"region": [n] * 500}, [[n] * 500]) for n in (1, 2)]
