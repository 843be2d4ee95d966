"""The encoders' cache keeps to its limits and still answers rightly."""

from __future__ import annotations

import numpy as np

from churnflow.llm.units import UnitCache
from churnflow.llm.words import SpanHasher


def test_cache_of_long_units_stays_small():
    cache = UnitCache(lambda units: [list(unit) for unit in units], values=20_000)
    for i in range(300):                       # long units, none of which comes twice
        units = [f"{i} {j} ".encode() * 60 for j in range(5)]
        data, ends = np.frombuffer(b"".join(units), np.uint8), np.cumsum(list(map(len, units)))
        starts = np.concatenate(([0], ends[:-1]))
        pool, at, sizes = cache.lookup(SpanHasher(data).hash(starts, ends), data, starts, ends)
        assert [bytes(pool[a:a + n].tolist()) for a, n in zip(at, sizes)] == units
        assert len(pool) <= 2 * (20_000 + len(data))
