"""Language identification with a byte-level bidirectional recurrent network.

The model is trained on a bounded sample and serialized with the tasks, so labelling a corpus takes
one scan and no shuffle. Texts are processed in consecutive windows, which keeps memory flat
regardless of length. A document's class probabilities are the mean of its per-byte probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from tidecast.llm import gru
from tidecast.llm.rows import with_struct_fields

UNDETERMINED = "und"
WINDOW_BYTES = 256
_WINDOWS_PER_BATCH = 384
_TRAINING_SPAN = 32
_TRAINING_BATCH = 96


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training.

    Training uses one excerpt of ``excerpt_bytes`` per document, sampling about ``n_per_language``
    documents per language and at most ``max_documents`` in total.
    """

    n_per_language: int = 1_000
    max_documents: int = 50_000
    excerpt_bytes: int = 1_024
    n_units: int = 16
    n_steps: int = 300
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Trained network weights and the language label of each class."""

    languages: tuple[str, ...]
    weights: gru.Weights

    def pooled_probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the mean per-byte class probabilities of each text, or zeros for an empty text."""
        totals = np.zeros((len(texts), len(self.languages)))
        indexed_chunks = (
            (row, text[start : start + WINDOW_BYTES])
            for row, text in enumerate(texts)
            for start in range(0, len(text), WINDOW_BYTES)
        )
        for batch in batched(indexed_chunks, _WINDOWS_PER_BATCH):
            rows, chunks = zip(*batch)
            windows = _pad_windows(chunks, WINDOW_BYTES)
            byte_probs = gru.predict_proba(self.weights, windows)
            byte_probs *= (windows != gru.PAD)[:, None]
            np.add.at(totals, list(rows), byte_probs.sum(axis=0).T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on a class-balanced sample of the ``text`` and ``lang`` columns.

    Rows with a null language or no letters are ignored. Sampling depends only on the texts, not on
    row order or partitioning. If there are no valid rows, the returned model has no languages.
    """
    excerpts = _sample_excerpts(labelled_docs, config)
    languages = tuple(sorted(excerpts))
    rng = np.random.default_rng(config.seed)
    weights = gru.init_weights(config.n_units, len(languages), rng)
    if languages:
        streams = [b" ".join(excerpts[language]) for language in languages]
        learning_rates = np.linspace(
            config.rate, config.rate / 20, config.n_steps
        ).tolist()
        gru.train(weights, _training_batches(streams, rng), learning_rates)
    return LanguageModel(languages, weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the most likely language of the full text) and ``score`` (its probability).

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties are broken by language name. Duplicate rows get the same prediction.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probs = model.pooled_probabilities(texts.fill_null(b"").to_pylist())
        scores = probs.max(axis=1)
        labels = np.where(
            scores > 0, np.array(model.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [pa.array(labels), scores], ["lang_pred", "score"]
        )

    text_bytes = when(_has_letter(col("text")), col("text").cast("binary"))
    return with_struct_fields(docs, predict(text_bytes), ["lang_pred", "score"])


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Texts that are null or contain no letters
    are always dropped. A model with no languages cannot classify the remaining texts, so they are
    kept unless ``languages`` is specified.
    """
    if not model.languages and languages is None:
        return docs.filter(_has_letter(col("text")))
    allowed_languages = list(model.languages if languages is None else languages)
    predictions = identify_language(
        docs.select("text", struct("*").alias("row")), model
    )
    is_accepted = col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    return predictions.filter(is_accepted).select("row.*")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_excerpts(
    labelled_docs: DataFrame, config: TrainingConfig
) -> dict[str, list[bytes]]:
    text_bytes = col("text").cast("binary")
    text_hash = xxhash64("text", lit(config.seed))
    n_starts = greatest(length(text_bytes) - config.excerpt_bytes + 1, lit(1))
    excerpt = substring(
        text_bytes, pmod(text_hash, n_starts).cast("int") + 1, config.excerpt_bytes
    )
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & _has_letter(col("text"))
    )
    # At most max_documents languages can be sampled, which bounds the size of the broadcast table.
    lang_counts = valid_docs.groupBy("lang").count().orderBy(desc("count"), "lang")
    lang_counts = broadcast(lang_counts.limit(config.max_documents))
    sample_bucket = pmod(xxhash64(text_hash), col("count")).alias("turn")
    sample = (
        valid_docs.select("lang", "text")
        .join(lang_counts, "lang")
        .select("lang", sample_bucket, excerpt.alias("excerpt"))
        .filter(col("turn") < config.n_per_language)
        .distinct()
        .orderBy("turn", "lang", "excerpt")
        .limit(config.max_documents)
    )
    excerpts: dict[str, list[bytes]] = {}
    for row in sample.collect():
        excerpts.setdefault(row.lang, []).append(bytes(row.excerpt))
    return excerpts


def _training_batches(
    streams: Sequence[bytes], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield labelled batches of random spans from each language's sampled text, indefinitely."""
    n_starts = np.array(
        [max(len(stream) - _TRAINING_SPAN + 1, 1) for stream in streams]
    )
    while True:
        labels = rng.integers(len(streams), size=_TRAINING_BATCH)
        starts = rng.integers(n_starts[labels])
        spans = [
            streams[label][start : start + _TRAINING_SPAN]
            for label, start in zip(labels, starts)
        ]
        yield _pad_windows(spans, _TRAINING_SPAN), labels


def _pad_windows(chunks: Sequence[bytes], width: int) -> np.ndarray:
    windows = np.full((len(chunks), width), gru.PAD, np.int16)
    data_mask = np.arange(width) < np.array([len(chunk) for chunk in chunks])[:, None]
    windows[data_mask] = np.frombuffer(b"".join(chunks), np.uint8)
    return np.ascontiguousarray(windows.T)
