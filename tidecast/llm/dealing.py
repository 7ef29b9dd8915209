"""Seeded sampling and permutation helpers for assigning blocks from multiple sources to shards."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tidecast.llm.hashing import mix64

_FEISTEL_ROUNDS = 6


def allocate_with_caps(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no cap is exceeded."""
    if weights.shape != caps.shape or not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("every source needs a finite weight that is not negative")
    targets, active = np.zeros(len(caps)), weights > 0
    while active.any():
        targets[active] = (
            (total - targets[~active].sum()) * weights[active] / weights[active].sum()
        )
        over_cap = targets > caps
        if not over_cap.any():
            break
        targets[over_cap], active[over_cap] = caps[over_cap], False
    return targets


def sample_hypergeometric(
    counts: np.ndarray, n_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``n_samples`` items without replacement and return the count per category.

    The sampling is exact for any population size, whereas NumPy's sampler is limited to a billion
    items. Each item is first sampled independently, and the small surplus or shortfall is then
    corrected by uniform sampling.
    """
    sampled = rng.binomial(counts, n_samples / max(counts.sum(), 1))
    surplus = int(sampled.sum()) - n_samples
    pool = sampled if surplus > 0 else counts - sampled
    indices = rng.choice(pool.sum(), abs(surplus), replace=False)
    categories = np.searchsorted(pool.cumsum(), indices, side="right")
    return sampled - np.sign(surplus) * np.bincount(categories, minlength=len(counts))


def shard_quota(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's start offset and sample count per source by bisecting the shard range."""
    total, low, high = int(quotas.sum()), 0, n_shards
    offsets, counts = np.zeros_like(quotas), quotas
    while high - low > 1:
        mid = (low + high) // 2
        n_left = total * mid // n_shards - total * low // n_shards
        left_counts = sample_hypergeometric(
            counts, n_left, np.random.default_rng([seed, low, high])
        )
        if shard < mid:
            high, counts = mid, left_counts
        else:
            low = mid
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def permute(
    indices: np.ndarray, sizes: np.ndarray, keys: Sequence[np.ndarray | int]
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` given by its keys.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values
    (Black and Rogaway, 2002). The permutation is never materialized in memory.
    """
    key = np.zeros(len(indices), np.uint64)
    for key_part in keys:
        key = mix64(key + np.asarray(key_part).astype(np.uint64))
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(mix64(key[pending] + round_idx) + right) & mask
            )
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
