"""Benchmark decontamination using SimHash over sliding windows, with built-in Spark functions only.

1. Each document is scanned with a sliding window of every benchmark item length, at a stride of one
   word. A window cannot reach the threshold if too many of its shingles have full weight and occur
   in no item of that length. This prefilter is a lookup in a bounded table, so clean text is never
   shuffled. Consecutive remaining windows are merged into *spans*, which store each shingle once.
2. Each window and item gets a 64-bit SimHash of its weighted shingles (Charikar, 2002), computed
   from running sums over the span.
3. Fingerprints are split into blocks. Two fingerprints within the Hamming radius differ by at most
   ``radius // n_blocks`` bits in some block, so joining on the items' blocks and their bit-flipped
   variants finds every such pair (multi-index hashing; Norouzi et al., 2012).
4. Each candidate pair is verified by the exact weighted Jaccard similarity of its shingles. This is
   also a running sum, so the cost per leak is linear in the item length.

Shingles that occur in many items are down-weighted, so question template boilerplate counts little.
An item shorter than one shingle is treated as a single shingle and matched exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    arrays_zip,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    ln,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tidecast.functions.columns import let
from tidecast.llm.expressions import (
    bucket_count,
    hash_to_bucket,
    bucket_table,
    explode_once,
    indices,
    with_lookup_table,
)
from tidecast.llm.rows import left_join_lookup, content_key, unique_column_name
from tidecast.llm.scratch import ScratchSpace, broadcast_if_small
from tidecast.llm.words import as_fraction

_FULL_WEIGHT = 1_000
_BUCKETS_PER_SHINGLE = 32
_MATCH_BYTES = 100
# The number of windows in a span is capped at this value plus the window length in shingles.
_WINDOWS_PER_SPAN = 4_096
# Thai, Lao, Myanmar, Khmer, kana and Han have no word delimiters, so each letter counts as a word.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}"
    r"\x{31F0}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
_WORD = r"[\p{L}\p{N}&&[^" + _UNSPACED_SCRIPT_RANGES + r"]]+|[\p{L}\p{N}]"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching documents against benchmark items.

    A leak is a window within ``radius`` bits of an item, with similarity of at least ``threshold``.

    Each item line with at least ``min_line_words`` words is also matched separately, since a
    question often leaks without its answers.

    An item shorter than one shingle may be a common phrase, so it counts as contamination only if
    it occurs in at most ``rare_texts + rare_share * row_count`` distinct texts.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 17
    n_blocks: int = 6
    min_line_words: int = 10
    rare_texts: int = 5
    rare_share: float = 0.001

    def __post_init__(self) -> None:
        as_fraction(self.threshold)
        if self.shingle_words < 1 or self.radius < 0 or not 2 <= self.n_blocks <= 64:
            raise ValueError("need shingle_words >= 1, radius >= 0 and 2 to 64 blocks")


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array with the best window per matched item.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Each leak contains the ``item_id``, the
    ``similarity``, and the window's zero-based ``first_word`` and ``n_words``. Ties are broken by
    longest window, then earliest. Words are case-insensitive sequences of letters and digits, or
    single letters in scripts without spaces.

    Null and empty texts are never contaminated. An item shorter than one shingle matches where its
    exact word sequence occurs; it is always listed, but sets ``contaminated`` only if it is rare.
    An item with no words matches nothing. Items and texts are never truncated, and a document
    shorter than an item is treated as padded with non-matching words. Only texts are compared, so
    null or duplicate IDs and duplicate rows need no special handling.
    """
    leaks_df = _find_leaks_by_text(docs_df, benchmark_df, config)
    joined_df = left_join_lookup(docs_df, content_key("text"), leaks_df)
    defaults = {"contaminated": lit(False), "leaks": array()}
    return joined_df.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    key_col = unique_column_name(docs_df, "_key")
    leaks_df = _find_leaks_by_text(docs_df, benchmark_df, config)
    contaminated_df = leaks_df.filter("contaminated").select(col("key").alias(key_col))
    return docs_df.join(
        contaminated_df, content_key("text") == col(key_col), "left_anti"
    )


def _find_leaks_by_text(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    with ScratchSpace(docs_df.sparkSession, "decontamination") as scratch:
        passages_df = _item_passages(benchmark_df, config)
        width = config.shingle_words
        shingled_df = passages_df.select(
            "item_id", _shingles(col("words"), width).alias("shingles")
        )
        nonempty_df = shingled_df.withColumn("length", F.size("shingles")).filter(
            col("length") > 0
        )
        items_df = scratch.store(_with_span_id(nonempty_df))
        short_items_df = scratch.store(
            passages_df.filter(F.size("words").between(1, width - 1))
        )
        spans_df = scratch.store(_find_candidate_spans(docs_df, items_df, config))
        item_ids_df = items_df.select(col("span_id").alias("other_id"), "item_id")
        similar_df = _find_similar_windows(spans_df, items_df, config, scratch).join(
            item_ids_df, "other_id"
        )

        matches_df = spans_df.join(scratch.store(similar_df), "span_id").select(
            "key",
            "item_id",
            "similarity",
            (col("first_word") + col("start")).alias("first_word"),
            (col("length") + width - 1).alias("n_words"),
            lit(True).alias("counts"),
        )
        if not short_items_df.isEmpty():
            exact_df = scratch.store(_find_exact_matches(docs_df, short_items_df))
            max_texts = config.rare_texts + config.rare_share * docs_df.count()
            is_rare = (count_distinct("key") <= max_texts).alias("counts")
            phrases_df = scratch.store(exact_df.groupBy("shingle").agg(is_rare))
            matches_df = matches_df.unionByName(
                exact_df.join(phrases_df, "shingle").drop("shingle")
            )
        leak = struct("item_id", "similarity", "first_word", "n_words")
        rank_key = struct("similarity", "n_words", -col("first_word"))
        aggs = [max_by(leak, rank_key).alias("leak"), F.max("counts").alias("counts")]
        best_df = scratch.keep(matches_df.groupBy("key", "item_id").agg(*aggs))
    leaks_df = best_df.groupBy("key").agg(
        sort_array(collect_list("leak")).alias("leaks"),
        F.max("counts").alias("contaminated"),
    )
    return broadcast_if_small(leaks_df, best_df.count() * _MATCH_BYTES)


def _find_similar_windows(
    spans_df: DataFrame, items_df: DataFrame, config: MatchConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``start`` and ``similarity`` of the best window per span and ``other_id``."""
    weights_df = scratch.store(_shingle_weights(items_df))
    span_shingles_df, item_shingles_df = (
        scratch.store(_explode_weighted_shingles(df, weights_df))
        for df in (spans_df, items_df)
    )
    window_id = struct("span_id", "start", "total")
    window_hashes_df = scratch.store(
        _compute_simhashes(span_shingles_df).withColumn("span_id", window_id)
    )
    item_hashes_df = scratch.store(
        _compute_simhashes(item_shingles_df).withColumn("span_id", window_id)
    )
    pairs_df = join_within_hamming_radius(
        window_hashes_df, item_hashes_df, config
    ).select(
        "span_id.span_id",
        "span_id.start",
        col("other_id.span_id").alias("other_id"),
        (col("span_id.total") + col("other_id.total")).alias("both"),
    )
    return _verify_candidates(
        scratch.store(pairs_df), span_shingles_df, item_shingles_df, config.threshold
    )


def _words(text: Column) -> Column:
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD), 0)
    return transform(words, lambda word: xxhash64(word))


def _shingles(words: Column, width: int) -> Column:
    def hash_ngrams(tokens: Column) -> Column:
        starts = indices(0, F.size(tokens) - width)
        return transform(
            starts, lambda i: xxhash64(*(tokens[i + n] for n in range(width)))
        )

    return let(words, hash_ngrams)


def _item_passages(benchmark_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the hashed ``words`` of each full item and of each of its sufficiently long lines."""
    lines = F.filter(
        transform(split("text", "\n"), _words),
        lambda line: F.size(line) >= config.min_line_words,
    )
    passages = array_distinct(array_prepend(lines, _words(col("text"))))
    return benchmark_df.select("item_id", explode(passages).alias("words"))


def _find_exact_matches(docs_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Find the first exact occurrence of each item's ``words`` in each text, in a single pass."""
    items_df = items_df.select(
        "item_id", F.size("words").alias("n_words"), xxhash64("words").alias("shingle")
    )
    width_counts = items_df.groupBy("n_words").count().collect()

    def build_ngrams(words: Column, width: int) -> Column:
        def build_ngram(start: Column) -> Column:
            shingle = xxhash64(F.slice(words, start + 1, width)).alias("shingle")
            return struct(
                start.alias("first_word"), lit(width).alias("n_words"), shingle
            )

        return transform(indices(0, F.size(words) - width), build_ngram)

    ngrams = let(
        _words(col("text")),
        lambda words: concat(*(build_ngrams(words, n) for n, _ in width_counts)),
    )
    texts_df = docs_df.select("text", content_key("text").alias("key"))
    items_df = broadcast_if_small(
        items_df, sum(n for _, n in width_counts) * _MATCH_BYTES
    )
    return (
        explode_once(texts_df, "key", ngrams, "run")
        .select("key", "run.*")
        .join(items_df, ["n_words", "shingle"])
        .groupBy("key", "item_id", "shingle", "n_words")
        .agg(lit(1.0).alias("similarity"), F.min("first_word").alias("first_word"))
    )


def _shingle_weights(items_df: DataFrame) -> DataFrame:
    item_shingles_df = items_df.select(
        "item_id", explode("shingles").alias("shingle")
    ).distinct()
    weight = F.ceil(_FULL_WEIGHT / (1 + ln(count("*"))))
    return item_shingles_df.groupBy("shingle").agg(weight.alias("weight"))


def _find_candidate_spans(
    docs_df: DataFrame, items_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find spans of consecutive item-length windows that contain enough *hits*.

    A hit is a shingle that occurs in an item of that length or has less than full weight. All other
    shingles count fully against a window, so its hit ratio is an upper bound on its similarity. The
    lookup table stores bitmasks with one bit per item length, modulo 64.
    """
    length_counts = items_df.groupBy("length").count().collect()
    n_buckets = bucket_count(
        _BUCKETS_PER_SHINGLE * sum(length * n for length, n in length_counts)
    )
    downweighted_df = _shingle_weights(items_df).filter(col("weight") < _FULL_WEIGHT)
    bitmasks_df = (
        items_df.selectExpr(
            "shiftleft(1L, length % 64) AS sizes", "explode(shingles) AS shingle"
        )
        .union(downweighted_df.select(lit(-1), "shingle"))
        .groupBy(hash_to_bucket(col("shingle"), n_buckets).alias("bucket"))
        .agg(bit_or("sizes").alias("value"))
    )
    threshold = as_fraction(config.threshold)
    window_sizes = arrays_zip(
        lit([length for length, _ in length_counts]).cast("array<int>").alias("length"),
        lit([ceil(threshold * length) for length, _ in length_counts])
        .cast("array<int>")
        .alias("need"),
    )

    def build_spans(
        shingles: Column, hits: Column, length: Column, min_hits: Column
    ) -> Column:
        def get_window_starts(hit_idx: Column) -> Column:
            after_previous_hit = coalesce(get(hits, hit_idx - 1) + 1, lit(0))
            last_start = greatest(F.size(shingles) - length, lit(0))
            min_start = hits[hit_idx + min_hits - 1] - length + 1
            return indices(
                greatest(after_previous_hit, min_start),
                least(hits[hit_idx], last_start),
            )

        def build_span(first: Column, last: Column) -> Column:
            padding = indices(1, length - F.size(shingles)).cast("array<long>")
            span_shingles = concat(
                F.slice(shingles, first + 1, last - first + length), padding
            )
            fields = {"first_word": first, "length": length, "shingles": span_shingles}
            return struct(*(value.alias(name) for name, value in fields.items()))

        def merge_windows(starts: Column) -> Column:
            def is_span_end(i: Column) -> Column:
                next_start = get(starts, i) + 1
                is_split_point = next_start % (length + _WINDOWS_PER_SPAN) == 0
                return coalesce(
                    is_split_point | (next_start != get(starts, i + 1)), lit(True)
                )

            span_starts = F.filter(starts, lambda _, i: is_span_end(i - 1))
            return zip_with(
                span_starts, F.filter(starts, lambda _, i: is_span_end(i)), build_span
            )

        return let(
            flatten(transform(indices(0, F.size(hits) - min_hits), get_window_starts)),
            merge_windows,
        )

    def find_text_spans(table: Column, shingles: Column) -> Column:
        def get_bitmask(position: Column) -> Column:
            return table[hash_to_bucket(shingles[position], n_buckets)]

        def find_spans_for_size(hit_positions: Column, size: Column) -> Column:
            hits = F.filter(
                hit_positions,
                lambda pos: getbit(get_bitmask(pos), size.length % 64) == 1,
            )
            return let(
                hits,
                lambda bound_hits: build_spans(
                    shingles, bound_hits, size.length, size.need
                ),
            )

        def find_all_spans(hit_positions: Column) -> Column:
            eligible_sizes = F.filter(
                window_sizes, lambda size: size.need <= F.size(hit_positions)
            )
            return flatten(
                transform(
                    eligible_sizes,
                    lambda size: find_spans_for_size(hit_positions, size),
                )
            )

        positions = indices(0, F.size(shingles) - 1)
        return let(
            F.filter(positions, lambda pos: get_bitmask(pos) != 0), find_all_spans
        )

    shingles = _shingles(_words(col("text")), config.shingle_words)
    spans = let(
        col("table"),
        lambda table: let(shingles, lambda hashes: find_text_spans(table, hashes)),
    )
    texts_df = docs_df.select("text", content_key("text").alias("key"))
    texts_df = with_lookup_table(texts_df, bucket_table(bitmasks_df, n_buckets))
    return _with_span_id(
        explode_once(texts_df, "key", spans, "span").select("key", "span.*")
    )


def _with_span_id(df: DataFrame) -> DataFrame:
    return df.withColumn("span_id", content_key("length", "shingles"))


def _explode_weighted_shingles(spans_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Explode each distinct span into rows of position (``place``), ``shingle`` and ``weight``."""
    last_start = (F.size("shingles") - col("length")).alias("last_start")
    return (
        spans_df.select("span_id", "length", "shingles")
        .distinct()
        .select(
            "span_id",
            "length",
            last_start,
            posexplode("shingles").alias("place", "shingle"),
        )
        .join(weights_df, "shingle", "left")
        .fillna(_FULL_WEIGHT, ["weight"])
    )


def _weight_deltas(add_at: Column, remove_at: Column) -> Column:
    """Return (``start``, ``mass``) deltas that add and remove a shingle's weight in a running sum."""
    deltas = ((add_at, col("weight")), (remove_at, -col("weight")))
    return array(
        *(struct(start.alias("start"), delta.alias("mass")) for start, delta in deltas)
    )


def _compute_simhashes(shingles_df: DataFrame) -> DataFrame:
    """Compute the ``total`` weight and ``simhash`` of the window at each ``start`` of each span."""
    votes = [
        f"sum(if(getbit(bits, {bit}) = 1, mass, -mass)) AS vote_{bit}"
        for bit in range(64)
    ]
    over_clause = "OVER (PARTITION BY span_id ORDER BY start ROWS UNBOUNDED PRECEDING)"
    bits = (
        f"if(sum(vote_{bit}) {over_clause} > 0, shiftleft(1L, {bit}), 0L)"
        for bit in range(64)
    )
    position = col("place")
    deltas = _weight_deltas(
        greatest(position - col("length") + 1, lit(0)), position + 1
    )
    window_exprs = [
        f"sum(mass) {over_clause} AS total",
        f"{' | '.join(bits)} AS simhash",
    ]
    return (
        shingles_df.repartition("span_id")
        .select("*", xxhash64("shingle").alias("bits"), inline(deltas))
        .filter(col("start") <= col("last_start"))
        .groupBy("span_id", "length", "start")
        .agg(F.sum("mass").alias("mass"), *map(expr, votes))
        .selectExpr("span_id", "length", "start", *window_exprs)
    )


def join_within_hamming_radius(
    windows_df: DataFrame, items_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Pair all spans of equal ``length`` whose ``simhash`` differs in at most ``radius`` bits."""
    n_blocks = config.n_blocks
    n_flips = config.radius // config.n_blocks
    blocks = [
        range(64 * n // n_blocks, 64 * (n + 1) // n_blocks) for n in range(n_blocks)
    ]

    def explode_join_keys(spans_df: DataFrame, max_flips: int) -> DataFrame:
        variants = []
        for block_idx, block in enumerate(blocks):
            flip_masks = ", ".join(
                f"{sum(1 << bit for bit in bits)}L"
                for n in range(max_flips + 1)
                for bits in combinations(range(len(block)), n)
            )
            value = f"(shiftright(simhash, {block.start}) & {(1 << len(block)) - 1}L)"
            variant = f"named_struct('block', {block_idx}, 'value', {value} ^ flip)"
            variants.append(expr(f"transform(array({flip_masks}), flip -> {variant})"))
        return spans_df.select(
            "span_id", "length", "simhash", inline(concat(*variants))
        )

    index_df = explode_join_keys(items_df, n_flips).withColumnsRenamed(
        {"span_id": "other_id", "simhash": "other"}
    )
    return (
        explode_join_keys(windows_df, 0)
        # Force a sort-merge join: Spark's size estimate reflects the items, not their many variants.
        .join(index_df.hint("merge"), ["length", "block", "value"])
        .filter(bit_count(col("simhash").bitwiseXOR(col("other"))) <= config.radius)
        .select("span_id", "other_id")
        .distinct()
    )


def _verify_candidates(
    pairs_df: DataFrame,
    span_shingles_df: DataFrame,
    item_shingles_df: DataFrame,
    threshold: float,
) -> DataFrame:
    """Return the most similar candidate window per span and item, if it meets the threshold.

    If a shingle occurs ``count`` times in the item, only its first ``count`` occurrences in a
    window contribute to the intersection.
    """
    pair_keys = ["span_id", "other_id"]
    positions = col("places")

    def get_overlap_deltas(position: Column, idx: Column) -> Column:
        lagged_position = get(positions, (idx - col("count")).cast("int"))
        return _weight_deltas(
            greatest(position - col("length"), lagged_position) + 1, position + 1
        )

    item_counts_df = item_shingles_df.groupBy(
        col("span_id").alias("other_id"), "shingle"
    ).count()
    deltas_df = (
        span_shingles_df.groupBy("span_id", "length", "shingle", "weight")
        .agg(sort_array(collect_list("place")).alias("places"))
        .join(pairs_df.select(pair_keys).distinct(), "span_id")
        .join(item_counts_df, ["other_id", "shingle"])
        .select(*pair_keys, inline(flatten(transform(positions, get_overlap_deltas))))
    )
    intersection = F.sum("mass").over(Window.partitionBy(*pair_keys).orderBy("start"))
    best = F.max(struct("similarity", (-col("start")).alias("earliness")))
    return (
        deltas_df.unionByName(pairs_df, allowMissingColumns=True)
        .withColumn("similarity", intersection / (col("both") - intersection))
        .filter(col("similarity") >= threshold)
        .groupBy(*pair_keys)
        .agg(
            best["similarity"].alias("similarity"), (-best["earliness"]).alias("start")
        )
    )
