"""Vectorised 64-bit hashes for the work that runs inside tasks."""

from __future__ import annotations

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values one to one, so that every bit depends on all others."""
    values = values + np.uint64(_GOLDEN)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_FIRST)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_SECOND)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of ``width`` values, by joining the hashes of ever longer runs."""
    covered = 1
    while (step := min(covered, width - covered)) > 0:
        mixed = values[:-step] * np.uint64(_FIRST + 2 * covered)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(_SECOND)
        mixed += values[step:]
        values, covered = mixed, covered + step
    return mix64(values)
