"""Mix sources to target weights, producing shards that are uniform samples of the mix.

Each source's documents are concatenated in a seeded random order and split into blocks of words.
A source's target determines its exact block quota. A binary tree over the shards splits the quotas
using multivariate hypergeometric draws, which distributes blocks as a global shuffle would. Each
tree node is seeded by its position, so tasks compute their own shards from the root without
coordination. A shard's draws are mapped through a per-epoch permutation of the source's blocks, so
no two shards get the same block in an epoch. Finally, each shard shuffles its blocks locally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from tidecast.llm.dealing import allocate_with_caps, permute, shard_quota
from tidecast.llm.rows import content_key
from tidecast.llm.scratch import ScratchSpace
from tidecast.llm.words import NON_WHITESPACE_PATTERN, count_words
from tidecast.session import get_target_parallelism

MAX_SOURCES = 100_000
_DOCUMENTS_PER_RUN = 10_000

Source = str | None
SourceWeights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a source mix.

    ``volume`` is the output size as a multiple of the corpus word count. ``max_epochs`` caps how
    many times each word is used.
    """

    volume: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 2_048
    shard_blocks: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.volume, self.max_epochs, self.seed) < 0:
            raise ValueError("volume, max_epochs and seed must not be negative")
        if min(self.block_words, self.shard_blocks) < 1:
            raise ValueError("block_words and shard_blocks must be at least 1")


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``pieces`` maps the word spans of each document to blocks within shards."""

    docs: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size`` and sampled word count (``taken``), including repeats."""
        join_keys = ["source_no", "start", "size"]
        sampled_counts = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        usage_df = self.layout.join(sampled_counts, join_keys, "left").fillna(
            {"taken": 0}
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def shards(self) -> DataFrame:
        """Return the text of each span, partitioned by ``shard`` and sorted in reading order.

        Spans keep their trailing whitespace, so concatenating a document's spans rebuilds its text.
        """
        sort_cols = ["shard", "position", "block_offset"]
        span = struct(*sort_cols, "epoch", "first_word", "n_words")
        spans_by_doc = self.pieces.groupBy("key", "start").agg(
            collect_list(span).alias("pieces")
        )
        texts = self.docs.select(_row_key(), "doc_id", "source", "text").dropDuplicates(
            ["key"]
        )
        words = regexp_extract_all("text", lit(rf"{NON_WHITESPACE_PATTERN}\s*"), 0)

        def add_span_text(all_words: Column) -> Column:
            return transform(
                "pieces",
                lambda s: s.withField(
                    "text",
                    array_join(F.slice(all_words, s.first_word + 1, s.n_words), ""),
                ),
            )

        spans = inline(transform(array(words), add_span_text)[0])
        spans_df = texts.join(spans_by_doc, "key").select("doc_id", "source", spans)
        return spans_df.repartition("shard").sortWithinPartitions(*sort_cols)


def mix_sources(
    docs: DataFrame, weights: SourceWeights, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` where each ``source`` contributes words in proportion to its weight.

    ``weights`` is either a mapping from source to weight (missing sources default to 0) or a
    function that computes weights from the list of all sources, in code point order with null last.
    If ``max_epochs`` caps a source, its shortfall is redistributed to the others by weight. Each
    source contributes its target, rounded to the nearest word. Up to ``MAX_SOURCES`` sources are
    supported; only per-source totals are collected to the driver.

    Null is treated as a separate source. Null or empty text has size 0 and is never sampled. All
    rows count, including those with null or duplicate ids. The plan is deterministic for the same
    rows and seed.
    """
    with ScratchSpace(docs.sparkSession, "mix") as scratch:
        doc_sizes = scratch.store(
            docs.select(
                _row_key(), "doc_id", "source", count_words(col("text")).alias("size")
            )
        )
        sources = _compute_source_targets(doc_sizes, weights, config)
        layout = scratch.keep(_assign_word_offsets(doc_sizes, sources, config.seed))
    blocks = _assign_blocks_to_shards(docs.sparkSession, sources, config)
    return MixPlan(docs, layout, _pieces(layout, blocks, config.block_words))


def _row_key() -> Column:
    return content_key("doc_id", "source", "text").alias("key")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: SourceWeights, config: MixConfig
) -> pa.Table:
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_documents")
    )
    sources = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    if sources.num_rows > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_numpy()
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_with_caps(
        np.array(source_weights, float),
        config.max_epochs * sizes,
        config.volume * sizes.sum(),
    )
    sources = sources.append_column("target", pa.array(targets, pa.float64()))
    return sources.append_column("source_no", pa.array(range(len(names)), pa.int64()))


def _assign_word_offsets(
    doc_sizes: DataFrame, sources: pa.Table, seed: int
) -> DataFrame:
    """Compute each document's ``start`` word offset in its source with a two-level prefix sum.

    Each source is hash-partitioned into runs of bounded length, so no task sorts a whole source.
    """
    totals = doc_sizes.sparkSession.createDataFrame(sources).withColumnRenamed(
        "source", "name"
    )
    n_runs = greatest(
        ceil(col("n_documents") / _DOCUMENTS_PER_RUN), ceil(sqrt("n_documents"))
    )
    docs_with_run = (
        doc_sizes.join(broadcast(totals), col("source").eqNullSafe(col("name")))
        .withColumn("draw", xxhash64("key", lit(seed)))
        .withColumn("run", pmod("draw", n_runs))
    )

    def count_preceding_words(
        partition_cols: list[str], sort_cols: list[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    run_keys = ["source_no", "run"]
    runs = docs_with_run.groupBy(*run_keys).agg(F.sum("size").alias("size"))
    runs = runs.select(
        *run_keys, count_preceding_words(["source_no"], ["run"]).alias("run_start")
    )
    start = (col("run_start") + count_preceding_words(run_keys, ["draw", "key"])).alias(
        "start"
    )
    columns = ["key", "doc_id", "source", "source_no", "size", "source_size", "target"]
    return docs_with_run.join(runs, run_keys).select(*columns, start)


def _assign_blocks_to_shards(
    spark: SparkSession, sources: pa.Table, config: MixConfig
) -> DataFrame:
    """Return the block assigned to each shard position and the number of words used from it."""
    block_size, seed = config.block_words, config.seed
    sizes = sources["source_size"].to_numpy()
    targets = np.rint(sources["target"].to_numpy()).astype(np.int64)
    n_blocks = -(-sizes // block_size)
    n_epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
    quotas = n_epochs * n_blocks - (-remainder // block_size)
    n_shards = int(-(-quotas.sum() // config.shard_blocks))

    def build_shard(shard: int) -> pa.RecordBatch:
        offsets, counts = shard_quota(quotas, n_shards, shard, seed)
        source = np.repeat(np.arange(len(counts)), counts)
        draw_index = (
            np.arange(len(source)) + (offsets - (counts.cumsum() - counts))[source]
        )
        epoch, epoch_offset = np.divmod(draw_index, n_blocks[source])
        # A source's final partial block is not permuted, so all earlier draws get a full block.
        n_full_blocks = sizes[source] // block_size
        block = epoch_offset.copy()
        is_full = epoch_offset < n_full_blocks
        block[is_full] = permute(
            epoch_offset[is_full],
            n_full_blocks[is_full],
            (seed, source[is_full], epoch[is_full]),
        )
        remaining_words = (
            np.minimum(sizes[source], targets[source] - epoch * sizes[source])
            - epoch_offset * block_size
        )
        columns = {
            "shard": np.full(len(source), shard),
            "position": np.random.default_rng([seed, shard]).permutation(len(source)),
            "source_no": source,
            "epoch": epoch,
            "block": block,
            "used": np.minimum(remaining_words, block_size),
        }
        return pa.record_batch(columns)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(build_shard, batch["id"].to_pylist())

    shard_ids = spark.range(
        n_shards, numPartitions=max(1, min(n_shards, get_target_parallelism(spark)))
    )
    schema = (
        "shard long, position long, source_no long, epoch long, block long, used long"
    )
    # Hint a sort-merge join, as Spark would underestimate the output size from the tiny id input.
    return shard_ids.mapInArrow(build_shards, schema).hint("merge")


def _pieces(layout: DataFrame, blocks: DataFrame, block_size: int) -> DataFrame:
    doc_start = col("start")
    doc_end = col("start") + col("size")
    block_ids = sequence(
        expr(f"start div {block_size}"), expr(f"(start + size - 1) div {block_size}")
    )
    block_start = col("block") * block_size
    span_start = greatest(doc_start, block_start)
    return (
        layout.filter(col("size") > 0)
        .withColumn("block", explode(block_ids))
        .join(blocks, ["source_no", "block"])
        .withColumns(
            {
                "block_offset": (span_start - block_start).cast("int"),
                "first_word": (span_start - doc_start).cast("int"),
                "n_words": (
                    least(doc_end, block_start + col("used")) - span_start
                ).cast("int"),
            }
        )
        .filter(col("n_words") > 0)
        .drop("used", "source_size", "target")
    )
