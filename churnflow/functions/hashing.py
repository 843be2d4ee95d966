"""Seeded hash used to order persons for a repeatable split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_hash(key: Column | str, seed: int) -> Column:
    """Lower-case hex MD5 of ``'<seed>:' || key``, a NULL key hashed as the empty text.

    MD5 is stable across engines and releases, so the split does not depend on
    row order, partitioning or the random generator of any one runtime.
    """
    c = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(c.cast("string"), F.lit(""))))
