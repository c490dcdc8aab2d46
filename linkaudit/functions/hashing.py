"""Seeded, reproducible pseudo-random ordering keys.

Random draws are made by ordering rows on ``md5(seed | keys)``: the draw is
uniform, repeatable for a given seed and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols) -> Column:
    """Hex md5 of the seed and the key columns joined by ``'|'``."""
    parts = [F.lit(str(seed))] + [
        (F.col(c) if isinstance(c, str) else c).cast("string") for c in cols
    ]
    return F.md5(F.concat_ws("|", *parts))


def seeded_uniform_index(seed: int, modulus, *cols) -> Column:
    """An integer in ``[0, modulus)`` from the first 15 hex digits of the hash, far more than any fleet has sites."""
    h = F.conv(F.substring(seeded_hash(seed, *cols), 1, 15), 16, 10).cast("long")
    m = F.col(modulus) if isinstance(modulus, str) else modulus
    return F.pmod(h, m.cast("long"))
