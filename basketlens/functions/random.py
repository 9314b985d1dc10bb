"""Portable, partitioning-independent pseudo-randomness.

``rand()`` depends on how rows are spread over partitions, so a split or a
bootstrap drawn with it changes when the cluster or the input layout does.
These expressions derive the randomness from a seed and the row's own key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform_hash(seed: int, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) determined by ``seed`` and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    # Keep 53 bits so the double is exact and uniform.
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


# Cumulative probabilities of a Poisson(1) variable, and the value it takes for each 16-bit uniform.
_POISSON_CDF = np.exp(-1) * np.cumsum(1 / np.cumprod([1, *range(1, 13)]))
_POISSON_ONE = np.searchsorted(_POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Bits of 64-bit integers spread evenly (the finalizer of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def poisson_draws(keys: np.ndarray, times: np.ndarray, replicates: int) -> np.ndarray:
    """How often each of ``replicates`` resamples draws each key: a row of Poisson(``times``) counts per key.

    ``keys`` are 64-bit hashes, and a row depends on its key and ``times``
    alone. A value that occurs a million times is one key with ``times`` of a
    million, because independent Poisson counts add up to one.
    """
    steps = np.arange(1, -(-replicates // 4) + 1, dtype=np.uint64) * _STEP
    uniform = _mixed(keys.astype(np.uint64)[:, None] + steps).view(np.uint16)[:, :replicates]
    drawn = _POISSON_ONE[uniform] * (times == 1)[:, None]
    for i in np.flatnonzero(times > 1):
        drawn[i] = np.random.Generator(np.random.Philox(key=int(keys[i].astype(np.uint64)))).poisson(times[i], replicates)
    return drawn
