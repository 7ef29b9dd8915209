"""Line deduplication by exact set-similarity join (PPJoin; Xiao et al., 2008), without UDFs.

1. Tokenize each line once and sort its tokens by ascending corpus frequency. Frequencies are
   counted per hash bucket to bound the table size; the join is exact under any fixed token order.
2. Deduplicate lines with identical token sets, keeping the first occurrence.
3. Join on prefix tokens, since similar sets must share one. Length and positional filters, and a
   parity bitmap that bounds the symmetric difference (Sandes et al., 2020), prune most pairs in the
   join. When even the rarest tokens are frequent, as in numeric tables, the join key is a token
   pair (Wang, Li and Feng, 2012). Any remaining hot keys are salted.
4. Verify Jaccard similarity on the original tokens. One earlier match is enough to remove a line,
   so each line is compared with the earliest postings for its tokens first, and with the rest only
   if still unmatched. The pair count for a cluster of near-duplicates is thus roughly linear.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    array_union,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    log2,
    lower,
    lpad,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tidecast.functions.columns import let
from tidecast.llm.expressions import (
    MAX_BUCKETS,
    bucket_count,
    hash_to_bucket,
    bucket_table,
    explode_once,
    indices,
    with_lookup_table,
)
from tidecast.llm.rows import (
    left_join_lookup,
    id_sort_key,
    unique_column_name,
    with_struct_fields,
)
from tidecast.llm.scratch import ScratchSpace, broadcast_if_small, on_local_disks
from tidecast.llm.words import as_fraction, is_blank
from tidecast.operators.skew import salt_join_inputs, top_k_per_key

# Number of earliest sets per token to compare against in each pass; the last pass has no limit.
_MAX_SETS_BY_PASS = (1, 32, None)
_RARITY_SHIFT = 55
# Sets above this size would saturate a 64-bit bitmap, so they get a second one.
_SMALL_SET_SIZE = 64
# Tokens at or above this frequency level (about 3,000 occurrences) are paired into composite join
# keys in sets of up to this size.
_FREQUENT, _MAX_PAIRED_SET = 24, 40
_SETS_PER_SALT, _HOLDERS_PER_SALT = 5_000, 250
_PLACE_BYTES, _TOKEN_BYTES = 100, 64


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, *, drop_emptied: bool = False
) -> DataFrame:
    """Remove lines from ``text`` that are similar to an earlier line, and add line counts.

    Text is split on line feeds. Two lines are similar if their sets of lowercased,
    whitespace-delimited tokens have a Jaccard similarity of at least ``threshold``. Lines are
    ordered by ``doc_id`` (nulls last), then by line number. The earlier line may be in the same
    document and may itself be removed.

    Adds ``n_lines`` and ``n_removed``. Blank lines are always kept. Null text stays null; both null
    and empty text have zero lines. Rows with the same id and text are treated as one document and
    get the same result; different texts with the same id are ordered by hash. If ``drop_emptied``
    is set, documents that lose all of their tokens are dropped.
    """
    threshold = as_fraction(threshold)
    # A fast hash is enough, as it only has to distinguish texts that share an id.
    hashes = (lpad(F.hex(xxhash64(name)), 16, "0") for name in ("doc_id", "text"))
    key = coalesce(unhex(concat(*hashes)), lit(b""))
    kept_lines_col = unique_column_name(docs, "_kept_lines")
    texts = docs.select(key.alias("key"), "doc_id", "text")
    with ScratchSpace(docs.sparkSession, "line-dedup") as scratch:
        with on_local_disks(_hash_lines(texts)):
            sets = scratch.store(
                _deduplicate_token_sets(
                    texts, *_build_rarity_table(texts, scratch), threshold
                )
            )
        matched = _find_sets_with_earlier_match(sets, texts, threshold, scratch)
        kept_lines_by_doc = scratch.keep(
            sets.join(matched, "set_id", "left_anti")
            .groupBy("place.key")
            .agg(collect_list("place.line_no").alias(kept_lines_col))
        )
    rebuilt = let(
        _lines(col("text")), lambda lines: _rebuild_text(lines, col(kept_lines_col))
    )
    joined = left_join_lookup(docs, key, kept_lines_by_doc)
    if drop_emptied:
        joined = joined.filter(col(kept_lines_col).isNotNull() | is_blank(col("text")))
    return with_struct_fields(joined, rebuilt, ["text", "n_lines", "n_removed"]).drop(
        kept_lines_col
    )


def _lines(text: Column) -> Column:
    return when(text != "", split(text, "\n")).otherwise(array().cast("array<string>"))


def _pieces(line: Column) -> Column:
    """Lowercase a line and split it on whitespace, avoiding a regex split for most lines."""
    lowercased = lower(line)
    has_control_chars = line.rlike(r"[\t-\r]")
    return when(has_control_chars, split(lowercased, r"\s")).otherwise(
        split(lowercased, " ")
    )


def _tokenize(line: Column) -> Column:
    return array_remove(_pieces(line), "")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each line's sort key (``place``) and token ``hashes``, including empty tokens."""
    numbered_lines = posexplode(_lines(col("text"))).alias("line_no", "line")
    sort_key = id_sort_key("doc_id", "key", "line_no").alias("place")
    hashes = transform(_pieces(col("line")), lambda token: xxhash64(token)).alias(
        "hashes"
    )
    return texts.select("key", "doc_id", numbered_lines).select(sort_key, hashes)


def _build_rarity_table(
    texts: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return a lookup table of log-scaled token counts per hash bucket, and the bucket count."""
    tokens = _hash_lines(texts).select(explode("hashes").alias("token"))
    bucket = hash_to_bucket(col("token"), MAX_BUCKETS).alias("bucket")
    counts = scratch.store(tokens.groupBy(bucket).count())
    n_buckets = max(bucket_count(2 * counts.count()), 8)
    bucket = hash_to_bucket(col("bucket"), n_buckets)

    def pack_level(byte: int) -> Column:
        count = F.sum(when(bucket % 8 == byte, col("count")))
        return shiftleft(zeroifnull(ceil(2 * log2(count))), 8 * byte)

    def unpack_levels(packed_value: Column) -> Column:
        levels = (
            shiftright(packed_value, 8 * byte).bitwiseAND(255) for byte in range(8)
        )
        return array(*(level.cast("byte") for level in levels))

    # Pack eight frequency levels into each long to join and sort an eighth as many rows.
    packed = counts.groupBy(shiftright(bucket, 3).alias("bucket")).agg(
        sum(map(pack_level, range(8))).alias("value")
    )
    table = flatten(transform("table", unpack_levels)).alias("table")
    return bucket_table(packed, n_buckets // 8).select(table), n_buckets


def _split_hashes_by_sign(lines: DataFrame) -> DataFrame:
    """Split each line's distinct hashes by sign, so each hash goes into one of the two bitmaps.

    This is a separate projection so that it uses codegen; as a lambda argument it would be
    interpreted.
    """
    tokens = array_remove(array_distinct("hashes"), xxhash64(lit("")))
    sorted_hashes = sort_array(concat(tokens, array(lit(0).cast("long")))).alias(
        "sorted"
    )
    pivot = array_position("sorted", 0).cast("int")
    low = F.slice("sorted", 1, pivot - 1)
    high = F.slice("sorted", pivot + 1, F.size("sorted"))
    halves = struct(low.alias("low"), high.alias("high"))
    return lines.select("place", sorted_hashes).select("place", inline(array(halves)))


def _deduplicate_token_sets(
    texts: DataFrame, rarity_table: DataFrame, n_buckets: int, threshold: Fraction
) -> DataFrame:
    """Return one row per token set, with its earliest ``place``, size, bitmaps and prefix."""

    def rank_token(token_hash: Column) -> Column:
        # Keep the elements non-nullable so Spark can sort the array without boxing.
        level = zeroifnull(
            col("table")[token_hash.bitwiseAND(n_buckets - 1)].cast("long")
        )
        tiebreaker = shiftrightunsigned(token_hash, 64 - _RARITY_SHIFT)
        return shiftleft(level, _RARITY_SHIFT).bitwiseOR(tiebreaker)

    def build_parity_bitmap(col_name: str) -> Column:
        return expr(
            f"aggregate({col_name}, 0L, (bits, x) -> bits ^ shiftleft(1L, int(x & 63)))"
        )

    ranked = with_lookup_table(
        _split_hashes_by_sign(_hash_lines(texts)), rarity_table
    ).select(
        "place",
        sort_array(transform(concat("low", "high"), rank_token)).alias("ranks"),
        build_parity_bitmap("low").alias("low_bits"),
        build_parity_bitmap("high").alias("high_bits"),
    )
    size = F.size("ranks").cast("long")
    prefix_length = _prefix_length(size, threshold)
    n_extra_tokens = _is_frequent(get("ranks", prefix_length - 1)).cast("int")
    summary = struct(
        "place",
        size.alias("size"),
        col("low_bits").bitwiseXOR(col("high_bits")).alias("bits"),
        when(size > _SMALL_SET_SIZE, col("low_bits")).alias("half_bits"),
        F.slice("ranks", 1, prefix_length + n_extra_tokens).alias("prefix"),
    )
    digests = [
        xxhash64(lit(seed), "ranks").alias(f"digest_{seed}") for seed in range(2)
    ]
    return (
        ranked.select(*digests, summary.alias("summary"))
        .groupBy("digest_0", "digest_1")
        .agg(F.min("summary").alias("first"))
        .filter(col("first.size") > 0)
        .select(monotonically_increasing_id().alias("set_id"), "first.*")
    )


def _prefix_length(size: Column, threshold: Fraction) -> Column:
    return (size - ceil(size * threshold.numerator / threshold.denominator) + 1).cast(
        "int"
    )


def _is_frequent(token: Column) -> Column:
    return shiftright(token, _RARITY_SHIFT) >= _FREQUENT


def _build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each set's prefix into postings, pairing frequent tokens with each later token.

    The second shared token of two similar sets is at most one position past their prefixes. A set
    that could match one too small or too large for pairing also emits its frequent tokens unpaired.
    """
    size = col("size")
    position = col("at")
    first_token = col("first")
    num = threshold.numerator
    denom = threshold.denominator
    use_pairs = _is_frequent(first_token) & (size <= _MAX_PAIRED_SET)
    pairs_only = (size * num > denom) & (size * denom <= _MAX_PAIRED_SET * num)
    second_positions = when(
        use_pairs, sequence(position + pairs_only.cast("int"), F.size("prefix") - 1)
    )
    pair_hash = xxhash64(first_token, get("prefix", "second"))
    return (
        sets.select("*", posexplode("prefix").alias("at", "first"))
        # Tokens at frequency level 0 occur only once in the corpus, so they cannot match.
        .filter(
            (shiftright(first_token, _RARITY_SHIFT) > 0)
            & (position < _prefix_length(size, threshold))
        )
        .withColumn("second", explode_outer(second_positions))
        .withColumn("position", greatest(position, col("second") - 1))
        .withColumn(
            "token", when(col("second") > position, pair_hash).otherwise(first_token)
        )
        .select("set_id", "size", "bits", "half_bits", "position", "token")
    )


def _is_candidate_pair(threshold: Fraction) -> Column:
    """Build the join condition for postings ``a`` and ``b``.

    Similar sets always satisfy it on their rarest shared token.
    """
    num = threshold.numerator
    denom = threshold.denominator
    return expr(f"""
        a.token = b.token AND a.salt = b.salt
        AND least(a.size - a.position, b.size - b.position) * {num + denom}
            >= (a.size + b.size) * {num}
        AND least(a.size, b.size) * {denom} >= greatest(a.size, b.size) * {num}
        AND a.set_id <> b.set_id
        AND coalesce(
                bit_count(a.half_bits ^ b.half_bits)
                    + bit_count(a.half_bits ^ b.half_bits ^ a.bits ^ b.bits),
                bit_count(a.bits ^ b.bits)
            ) * {num + denom} <= (a.size + b.size) * {denom - num}
    """)


def _get_candidate_postings(
    sets: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return postings that pass the filters against another set, without materializing pairs.

    In the smaller set of a pair, the shared token falls within a shorter prefix of rarer tokens.
    """
    postings = _build_postings(sets, threshold)
    frequent_postings = _build_postings(
        sets.filter(_is_frequent(element_at("prefix", -1))), threshold
    )
    key_counts = frequent_postings.groupBy("token").agg(F.count("*").alias("n_rows"))
    key_counts = scratch.store(key_counts.filter(col("n_rows") > _SETS_PER_SALT))
    num = threshold.numerator
    denom = threshold.denominator
    short_postings = postings.filter(
        col("position") * (num + denom) <= col("size") * (denom - num)
    )

    def salted_semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
        left, right = salt_join_inputs(
            left,
            right,
            ["token"],
            salt_by=["set_id"],
            sizes=key_counts,
            rows_per_salt=_SETS_PER_SALT,
        )
        candidates = left.alias("a").join(
            right.alias("b"), _is_candidate_pair(threshold), "semi"
        )
        return scratch.store(candidates.drop("salt"))

    larger = salted_semi_join(postings, short_postings)
    return larger.union(
        salted_semi_join(
            _prune_postings_by_bitmap(short_postings, larger, threshold, scratch),
            larger,
        )
    )


def _prune_postings_by_bitmap(
    postings: DataFrame,
    other_postings: DataFrame,
    threshold: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Drop postings whose bitmap rules out a match with all ``other_postings`` for their token.

    Only the bits on which all of those other postings agree are compared.
    """
    num = threshold.numerator
    denom = threshold.denominator
    token_stats = scratch.store(
        other_postings.groupBy(col("token").alias("other_token")).agg(
            F.max("size").alias("largest"),
            bit_and("bits").alias("in_all"),
            bit_or("bits").alias("in_any"),
        )
    )
    may_match = expr(f"""
        token = other_token
        AND bit_count((in_all & ~bits) | (bits & ~in_any)) * {num + denom}
            <= (size + largest) * {denom - num}
    """)
    return postings.join(
        broadcast_if_small(token_stats, token_stats.count() * _TOKEN_BYTES),
        may_match,
        "semi",
    )


def _find_sets_with_earlier_match(
    sets: DataFrame, texts: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    candidate_postings = _get_candidate_postings(sets, threshold, scratch)
    locations = scratch.store(
        sets.select("set_id", "place")
        .join(candidate_postings, "set_id", "semi")
        .orderBy("place")
        .withColumn("order", monotonically_increasing_id())
    )
    lines = scratch.store(_fetch_lines(locations, texts))
    unmatched = postings = scratch.store(
        candidate_postings.join(locations.drop("place"), "set_id").distinct()
    )

    def is_similar(left_tokens: Column, right_tokens: Column) -> Column:
        intersection_size = F.size(array_intersect(left_tokens, right_tokens)).cast(
            "long"
        )
        union_size = F.size(array_union(left_tokens, right_tokens)).cast("long")
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    tokenized_pair = array(_tokenize(col("line")), _tokenize(col("other_line")))
    matched = locations.select("order").limit(0)
    for max_sets in _MAX_SETS_BY_PASS:
        earliest = (
            top_k_per_key(postings, ["token"], ["order"], max_sets)
            if max_sets
            else postings
        )
        probes, earliest = salt_join_inputs(
            unmatched,
            earliest,
            ["token"],
            salt_by=["order"],
            rows_per_salt=_HOLDERS_PER_SALT,
        )
        candidates = scratch.store(
            probes.alias("a")
            .join(
                earliest.alias("b"),
                _is_candidate_pair(threshold) & expr("b.order < a.order"),
            )
            .select("a.order", col("b.order").alias("other"))
            .distinct()
        )
        verified = scratch.store(
            candidates.join(lines.toDF("other", "other_line"), "other")
            .join(lines, "order")
            .filter(let(tokenized_pair, lambda pair: is_similar(pair[0], pair[1])))
            .select("order")
        )
        matched = matched.union(verified)
        if max_sets is None:
            break
        # Only hot tokens need another pass; other postings have been compared with all earlier ones.
        hot_tokens = (
            postings.groupBy("token").count().filter(col("count") > max_sets + 1)
        )
        postings = scratch.store(
            postings.join(scratch.store(hot_tokens), "token", "semi")
        )
        if postings.isEmpty():
            break
        unmatched = postings.join(matched, "order", "anti")
    return locations.join(matched, "order", "semi").select("set_id")


def _fetch_lines(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the text of the few lines that have candidate matches."""
    line_refs = locations.groupBy("place.key").agg(
        collect_list(struct("order", "place.line_no")).alias("wanted")
    )

    def select_lines(lines: Column) -> Column:
        return transform("wanted", lambda ref: struct(ref.order, lines[ref.line_no]))

    return (
        texts.join(
            broadcast_if_small(line_refs, locations.count() * _PLACE_BYTES), "key"
        )
        .select(inline(let(_lines(col("text")), select_lines)))
        .toDF("order", "line")
    )


def _rebuild_text(lines: Column, kept_lines: Column) -> Column:
    kept_indices = coalesce(kept_lines, array())
    other_indices = array_except(indices(0, F.size(lines) - 1), kept_indices)
    output_indices = sort_array(
        concat(kept_indices, F.filter(other_indices, lambda i: is_blank(lines[i])))
    )

    def build_result(line_indices: Column) -> Column:
        joined = array_join(transform(line_indices, lambda i: lines[i]), "\n")
        return struct(
            when(F.size(line_indices) < F.size(lines), joined)
            .otherwise(col("text"))
            .alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(line_indices)).cast("long").alias("n_removed"),
        )

    return let(output_indices, build_result)
