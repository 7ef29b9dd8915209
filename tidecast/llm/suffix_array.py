"""Suffix sorting with the distributed difference-cover algorithm (Kulla and Sanders, 2007).

The input text is a DataFrame of blocks. Each block is an independent string, and the suffixes of
all blocks are sorted globally using the steps in ``difference_cover``. Lexicographic naming of the
triples and merging of the suffixes each use a distributed sample sort, and every recursion level is
materialized as a table. Ranks and names are positive and ordered but not consecutive, which avoids
a prefix sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidecast.llm import difference_cover as dc
from tidecast.llm.block_sort import (
    BLOCK_SCHEMA,
    scatter_gather,
    block_row,
    count_splitters_at_most,
    iter_rows,
    concat_bucket_results,
    sample_splitters,
    total_size,
    unpack,
)
from tidecast.llm.scratch import ScratchSpace
from tidecast.session import spread

# Indices of the extra fields appended to a suffix's merge key for prefix comparison.
_BLOCK, _PREFIX = -2, -1


def repeated_within_blocks(text: DataFrame, length: int) -> DataFrame:
    """Like ``SuffixSorter.repeated_positions``, but assumes there are no matches between blocks."""

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            block = unpack(row["data"])
            marked = np.flatnonzero(block[1])
            ranks = dc.rank_in_block(block, length)[marked]
            repeated = marked[
                dc.has_adjacent_duplicate_prefix(ranks, dc.prefix_hashes(block, length))
            ]
            yield pa.record_batch(block_row(row["block"], repeated[None]))

    return spread(text, "block").mapInArrow(find_repeats, BLOCK_SCHEMA)


@dataclass(frozen=True)
class SuffixSorter:
    """Sorts suffixes in buckets of about ``bucket_size``, storing each level in ``scratch``."""

    scratch: ScratchSpace
    bucket_size: int

    def ranks(self, text: DataFrame, depth: int) -> DataFrame:
        """Rank each block's marked suffixes globally by their first ``depth`` symbols."""
        if depth <= 3:
            return self._name(
                text, _triples_with_positions, lambda _, names: names[None]
            )
        size = total_size(text)

        def partition_suffixes(row: dict) -> tuple[np.ndarray, np.ndarray]:
            suffixes = _get_marked_suffixes(row)
            return suffixes, _assign_buckets(suffixes, splitters)

        def rank_bucket(bucket: int, suffixes: np.ndarray) -> np.ndarray:
            return np.stack(
                [suffixes[dc.POSITION], bucket * size + dc.merge(suffixes) + 1]
            )

        def assemble_block(results: pa.Table) -> pa.Table:
            positions, ranks = concat_bucket_results(results)
            ranks_by_position = ranks[positions.argsort()]
            return pa.table(
                block_row(results["block"][0].as_py(), ranks_by_position[None])
            )

        sampled = self._with_sample_ranks(text, depth)
        splitters = sample_splitters(
            sampled, _get_marked_suffixes, dc.merge, size, self.bucket_size
        )
        results = scatter_gather(sampled, partition_suffixes, rank_bucket)
        return self.scratch.store(
            results.groupBy("block").applyInArrow(assemble_block, BLOCK_SCHEMA), sampled
        )

    def repeated_positions(self, text: DataFrame, length: int) -> DataFrame:
        """Return, per block, the marked positions whose next ``length`` symbols match another's."""

        def with_prefix_hashes(row: dict) -> np.ndarray:
            hashes = dc.prefix_hashes(unpack(row["data"]), length)
            return np.vstack(
                [_get_marked_suffixes(row), np.full(len(hashes), row["block"]), hashes]
            )

        def partition_suffixes(row: dict) -> tuple[np.ndarray, np.ndarray]:
            suffixes = with_prefix_hashes(row)
            buckets = _assign_buckets(suffixes, splitters)
            if splitters is None:
                return suffixes, buckets
            # Send each splitter to both neighboring buckets so every adjacent pair is compared.
            local_indices = np.flatnonzero(splitters[_BLOCK] == row["block"])
            buckets[
                suffixes[dc.POSITION].searchsorted(
                    splitters[dc.POSITION, local_indices]
                )
            ] = local_indices
            return np.hstack([suffixes, splitters[:, local_indices]]), np.concatenate(
                [buckets, local_indices + 1]
            )

        def compare_adjacent(_: int, suffixes: np.ndarray) -> np.ndarray:
            is_repeated = dc.has_adjacent_duplicate_prefix(
                dc.merge(suffixes), suffixes[_PREFIX]
            )
            return ((suffixes[dc.POSITION] + 1) * is_repeated)[None]

        def assemble_block(results: pa.Table) -> pa.Table:
            encoded_positions = concat_bucket_results(results)[0]
            positions = np.sort(encoded_positions[encoded_positions > 0]) - 1
            return pa.table(block_row(results["block"][0].as_py(), positions[None]))

        sampled = self._with_sample_ranks(text, length)
        size = total_size(text)
        splitters = sample_splitters(
            sampled, with_prefix_hashes, dc.merge, size, self.bucket_size
        )
        results = scatter_gather(sampled, partition_suffixes, compare_adjacent)
        return self.scratch.store(
            results.groupBy("block").applyInArrow(assemble_block, BLOCK_SCHEMA), sampled
        )

    def _with_sample_ranks(self, text: DataFrame, depth: int) -> DataFrame:
        reduced = self._name(text, _sampled_triples, dc.reduced_text)
        ranks = self.ranks(reduced, -(-depth // 3))
        joined = text.join(ranks.select("block", col("data").alias("ranks")), "block")
        return self.scratch.store(joined, reduced, ranks)

    def _name(
        self,
        text: DataFrame,
        get_tuples: Callable[[dict], np.ndarray],
        build_output: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Assign global lexicographic names to tuples, deduplicating per block before shuffling."""
        size = total_size(text)
        splitters = sample_splitters(
            text, get_tuples, dc.dense_ranks, size, self.bucket_size
        )

        def partition_tuples(row: dict) -> tuple[np.ndarray, np.ndarray]:
            tuples = get_tuples(row)
            local_ranks = dc.dense_ranks(tuples)
            distinct_indices = np.empty(local_ranks.max() + 1, np.intp)
            distinct_indices[local_ranks] = np.arange(len(local_ranks))
            distinct_tuples = tuples.take(distinct_indices, axis=1)
            if splitters is None:
                return distinct_tuples, np.zeros(len(distinct_indices), np.intp)
            return distinct_tuples, count_splitters_at_most(splitters, distinct_tuples)

        def assign_names(bucket: int, tuples: np.ndarray) -> np.ndarray:
            return (bucket * 2 * size + dc.dense_ranks(tuples) + 1)[None]

        def assemble_block(block: pa.Table, results: pa.Table) -> pa.Table:
            [row] = block.to_pylist()
            names = concat_bucket_results(results)[0, dc.dense_ranks(get_tuples(row))]
            return pa.table(
                block_row(row["block"], build_output(_get_padded_text(row), names))
            )

        results = scatter_gather(text, partition_tuples, assign_names).groupBy("block")
        return self.scratch.store(
            text.groupBy("block")
            .cogroup(results)
            .applyInArrow(assemble_block, BLOCK_SCHEMA)
        )


def _get_padded_text(row: dict) -> np.ndarray:
    """Unpack a block and pad it with two trailing zeros.

    The padding gives every marked position a sample position, so no block drops out of the
    recursion.
    """
    return np.pad(unpack(row["data"]), ((0, 0), (0, 2)))


def _sampled_triples(row: dict) -> np.ndarray:
    return dc.select_sample_positions(dc.all_triples(_get_padded_text(row)[0]))


def _triples_with_positions(row: dict) -> np.ndarray:
    """Return the marked triples, with block and position as tiebreakers to avoid bucket skew."""
    symbols, marks = _get_padded_text(row)
    positions = np.flatnonzero(marks)
    return np.vstack(
        [
            dc.all_triples(symbols).take(positions, axis=1),
            np.full(len(positions), row["block"]),
            positions,
        ]
    )


def _get_marked_suffixes(row: dict) -> np.ndarray:
    text = _get_padded_text(row)
    ranks = dc.reduced_text(text, dc.select_sample_positions(text[0]))[1]
    ranks[ranks > 0] = unpack(row["ranks"])[0]
    return dc.build_suffix_merge_keys(text, ranks)


def _assign_buckets(suffixes: np.ndarray, splitters: np.ndarray | None) -> np.ndarray:
    if splitters is None:
        return np.zeros(suffixes.shape[1], np.intp)
    return dc.count_splitters_before(suffixes, splitters)
