"""Per-block steps of the DC3 difference-cover suffix sort (Kärkkäinen and Sanders, 2003).

1. Sort the triples at positions 1 and 2 modulo 3 and assign them lexicographic names (ranks).
2. Build a reduced text, two thirds as long, from the names and rank its suffixes recursively.
3. Merge the suffixes. Any two reach ranked positions after at most two symbols, so each comparison
   takes constant time.

A *text* is a two-row matrix: the zero-padded symbols, and a mask marking the positions whose
suffixes should be ranked. These only need to be ordered by their first ``depth`` symbols, which
limits the recursion to ``log3(depth)`` levels regardless of the text size.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidecast.llm.block_sort import count_splitters_at_most, sort_keys
from tidecast.llm.hashing import rolling_hashes

# Fields of a suffix merge key: its position, first two symbols, and next two sampled ranks.
POSITION, _FIRST, _SECOND, _NEAR_RANK, _FAR_RANK = range(5)
# Fields used to compare one suffix with another, keyed by their positions modulo 3.
_COMPARISON_FIELDS = {
    (0, 0): [_FIRST, _NEAR_RANK],
    (0, 1): [_FIRST, _NEAR_RANK],
    (0, 2): [_FIRST, _SECOND, _FAR_RANK],
    (1, 0): [_FIRST, _FAR_RANK],
    (1, 1): [_NEAR_RANK],
    (1, 2): [_NEAR_RANK],
    (2, 0): [_FIRST, _SECOND, _FAR_RANK],
    (2, 1): [_NEAR_RANK],
    (2, 2): [_NEAR_RANK],
}


def all_triples(values: np.ndarray) -> np.ndarray:
    """Return the triple starting at each position, as a three-row matrix."""
    return sliding_window_view(np.pad(values, (0, 2)), len(values))


def select_sample_positions(columns: np.ndarray) -> np.ndarray:
    """Select the columns at positions 1 modulo 3, followed by those at 2 modulo 3."""
    return np.concatenate([columns[..., 1::3], columns[..., 2::3]], axis=-1)


def dense_ranks(tuples: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each tuple."""
    return np.unique(sort_keys(*tuples), return_inverse=True)[1]


def reduced_text(text: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Build the reduced text from triple names, marking those whose rank a marked suffix needs."""
    needs_rank = all_triples(text[1, ::-1]).max(axis=0)[::-1]
    return np.insert(
        np.stack([names, select_sample_positions(needs_rank)]),
        len(text[0, 1::3]),
        0,
        axis=1,
    )


def build_suffix_merge_keys(text: np.ndarray, reduced_ranks: np.ndarray) -> np.ndarray:
    """Build the merge keys of the marked suffixes, given the ranks of the reduced text."""
    size = text.shape[1]
    n_mod1 = len(text[0, 1::3])
    symbols = np.pad(text[0], (0, 1))
    ranks = np.zeros(size + 2, np.int64)
    ranks[1:size:3], ranks[2:size:3] = (
        reduced_ranks[:n_mod1],
        reduced_ranks[n_mod1 + 1 :],
    )
    positions = np.flatnonzero(text[1])
    residues = positions - positions // 3 * 3
    near_ranks = ranks[positions + (residues == 0)]
    far_ranks = ranks[positions + 2 - (residues == 1)]
    return np.stack(
        [positions, symbols[positions], symbols[positions + 1], near_ranks, far_ranks]
    )


def _group_by_residue(suffixes: np.ndarray) -> list[np.ndarray]:
    residues = suffixes[POSITION] - suffixes[POSITION] // 3 * 3
    return [np.flatnonzero(residues == residue) for residue in range(3)]


def merge(suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's zero-based rank by sorting and then merging the three residue classes."""
    groups, fields, counts = [], [], []
    for residue, indices in enumerate(_group_by_residue(suffixes)):
        keys = sort_keys(
            *(
                suffixes[field].take(indices)
                for field in _COMPARISON_FIELDS[residue, residue]
            )
        )
        groups.append(indices[np.argsort(keys)])
        fields.append(
            {
                field: suffixes[field].take(groups[-1])
                for field in range(1, _FAR_RANK + 1)
            }
        )
        counts.append(np.arange(len(indices)))
    for left, right in ((0, 1), (0, 2), (1, 2)):
        field_pairs = zip(
            _COMPARISON_FIELDS[left, right], _COMPARISON_FIELDS[right, left]
        )
        keys = sort_keys(
            *(
                np.concatenate([fields[left][a], fields[right][b]])
                for a, b in field_pairs
            )
        )
        merged_ranks = np.empty_like(keys)
        merged_ranks[np.argsort(keys, kind="stable")] = np.arange(len(keys))
        for side, side_ranks in zip(
            (left, right), np.split(merged_ranks, [len(groups[left])])
        ):
            counts[side] += side_ranks - np.arange(len(side_ranks))
    ranks = np.empty(suffixes.shape[1], np.int64)
    ranks[np.concatenate(groups)] = np.concatenate(counts)
    return ranks


def count_splitters_before(suffixes: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """Count the splitter suffixes less than or equal to each suffix."""
    counts = np.zeros(suffixes.shape[1], np.intp)
    for residue, indices in enumerate(_group_by_residue(suffixes)):
        suffix_keys = suffixes[: _FAR_RANK + 1].take(indices, axis=1)
        for splitter_residue, splitter_indices in enumerate(
            _group_by_residue(splitters)
        ):
            bounds = splitters[
                np.ix_(_COMPARISON_FIELDS[splitter_residue, residue], splitter_indices)
            ]
            counts[indices] += count_splitters_at_most(
                bounds, suffix_keys[_COMPARISON_FIELDS[residue, splitter_residue]]
            )
    return counts


def prefix_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Hash the first ``length`` symbols of each marked suffix, which must be at least that long."""
    return rolling_hashes(text[0].view(np.uint64), length)[
        np.flatnonzero(text[1])
    ].view(np.int64)


def has_adjacent_duplicate_prefix(ranks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flag the suffixes whose prefix hash matches that of a suffix adjacent in rank.

    Only adjacent suffixes are compared, so 64-bit hash collisions cause about one false positive
    per ``2 ** 63`` suffixes.
    """
    order = np.argsort(ranks)
    equals_next = np.diff(hashes[order]) == 0
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[1:][equals_next]] = is_duplicate[order[:-1][equals_next]] = True
    return is_duplicate


def rank_in_block(text: np.ndarray, depth: int) -> np.ndarray:
    """Recursively rank a block's marked suffixes, starting from 1. Unmarked suffixes get 0."""
    ranks = np.zeros(text.shape[1], np.int64)
    marked = np.flatnonzero(text[1])
    if depth <= 3:
        ranks[marked] = (
            dense_ranks(all_triples(text[0]).take(marked, axis=1)[:depth]) + 1
        )
    else:
        reduced = reduced_text(
            text, dense_ranks(select_sample_positions(all_triples(text[0]))) + 1
        )
        ranks[marked] = (
            merge(build_suffix_merge_keys(text, rank_in_block(reduced, -(-depth // 3))))
            + 1
        )
    return ranks
