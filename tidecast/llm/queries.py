"""Predefined corpus queries of the form ``f(spark, data_dir)`` over a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    octet_length,
    sha2,
    size,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from tidecast.llm.decontamination import find_contamination
from tidecast.llm.embedding_dedup import embedding_components
from tidecast.llm.html_extraction import extract_main_text
from tidecast.llm.jaccard_join import SimilarityConfig, jaccard_components
from tidecast.llm.language import fit_language_model, identify_language
from tidecast.llm.lexical_search import search
from tidecast.llm.licenses import get_distinct_labels, scan_licenses
from tidecast.llm.line_dedup import remove_similar_lines
from tidecast.llm.mixing import MixConfig, Source, mix_sources
from tidecast.llm.secret_scan import SECRET_FORMATS, frequent_words, scan_secrets
from tidecast.llm.substring_dedup import remove_repeated_strings
from tidecast.llm.token_alignment import align_tokens, count_links
from tidecast.llm.token_groups import TokenizerPair
from tidecast.llm.warc import read_archives, resolve_revisits, write_archives
from tidecast.session import scratch_path
from tidecast.sources.tables import table_path

UPSAMPLED = MixConfig(volume=1.5, max_epochs=2)
CORE_NOTICES = ("cc by", "general public license", "all rights reserved")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``pages``, ``benchmark`` or ``embeddings`` with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def rotating_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through 5, 2 and 1."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_corpus(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of 400+ bytes, and hash the remainder."""
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return remove_repeated_strings(read_corpus(spark, data_dir), min_bytes=400).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the Jaccard similarity of three-word shingles, at a 0.9 threshold."""
    components = jaccard_components(
        read_corpus(spark, data_dir), SimilarityConfig(3, 0.9)
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are at least 80% similar to an earlier line in the corpus."""
    cleaned = remove_similar_lines(read_corpus(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and top similarity."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        zeroifnull(array_max("leaks.similarity")).alias("similarity"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a weighted mix of 150% of the corpus size."""
    return mix_sources(
        read_corpus(spark, data_dir), rotating_weights, UPSAMPLED
    ).usage()


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-format matches."""
    docs = read_corpus(spark, data_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return scan_secrets(docs, frequent_words(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_FORMATS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_FORMATS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's core notices, licence labels and restriction score."""
    core_notices = F.filter("notices", lambda notice: notice.phrase.isin(*CORE_NOTICES))
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(core_notices).cast("long").alias("n_base"),
        array_min(core_notices["word"]).alias("first_word"),
        array_max(core_notices["word"]).alias("last_word"),
        array_join(get_distinct_labels(core_notices), ",").alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label at cosine similarity >= 0.98, and count their links."""
    components = embedding_components(read_corpus(spark, data_dir, "embeddings"))
    return components.select("vec_id", "n_links", "component_id", "kept")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and report its links' corpus-wide frequencies."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    aligned = align_tokens(docs, count_links(docs, TokenizerPair.from_folder()))
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    metric_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return aligned.select("doc_id", *metric_columns, digest.alias("groups_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web pages to WARC archives and read back the record for each page."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    return resolve_revisits(read_archives(spark, archive_dir)).select(
        col("page_id").cast("long"),
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        col("original_page_id").cast("long").alias("refers_to"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item by lexical search score."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return search(docs, benchmark, k=10).select("item_id", inline("hits"))
