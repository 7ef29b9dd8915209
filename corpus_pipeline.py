"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the ``documents`` schema, including any extra columns. Every stage handles
texts of any length without truncation and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tidecast.llm.decontamination import decontaminate
from tidecast.llm.jaccard_join import drop_near_duplicates
from tidecast.llm.language import fit_language_model, filter_by_language
from tidecast.llm.line_dedup import remove_similar_lines
from tidecast.llm.mixing import mix_sources
from tidecast.llm.queries import UPSAMPLED, read_corpus, rotating_weights
from tidecast.llm.scratch import ScratchSpace


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or are not mostly in one of the labelled languages.

    Null and empty texts are dropped. A null ``lang`` only excludes a row from model training.
    Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left empty as a result.

    Among identical lines, the one with the lowest ``doc_id`` is kept (nulls last). Null and blank
    texts pass through. Duplicate rows are treated as one document and all get the same result.
    ``n_chars`` is recomputed.
    """
    wrapped_df = docs.select(struct("*").alias("row"), "doc_id", "text")
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        remove_similar_lines(wrapped_df, drop_emptied=True)
        .select(row.alias("row"))
        .select("row.*")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over five-word shingles.

    Each group keeps a single row with the lowest ``doc_id`` (nulls last), even if that row is
    duplicated. Null and blank texts are never grouped and pass through.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Matching uses only the text, so duplicate rows are either all kept or all dropped. Null and
    empty texts pass through.
    """
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Distribute words across shuffled shards by source weight, one row per document chunk.

    The output has ``doc_id``, ``source``, ``shard``, ``position``, ``block_offset``, ``epoch``,
    ``first_word``, ``n_words`` and ``text``; join on ``doc_id`` for any other column. Null and
    empty texts produce no chunks, a null source is treated as its own source, and duplicate rows
    are counted separately.
    """
    return mix_sources(docs, rotating_weights, UPSAMPLED).shards()


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    with ScratchSpace(spark, "corpus-pipeline") as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir), docs)
        return scratch.keep(STAGES[-1][1](spark, docs, sf_dir))
