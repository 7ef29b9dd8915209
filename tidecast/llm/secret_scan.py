"""Detect secrets: known formats, and hard-to-guess values in a credential context.

A regex cannot distinguish "password: changeme" from "password: k9#Vt2qLw", so the value's guess
cost is used to separate placeholders from secrets. A word's cost depends on its frequency rank in
the corpus, so prose after "the password is" is not flagged in any language the corpus contains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, desc, explode, length, when
from pyspark.sql.pandas.types import from_arrow_type

from tidecast.llm.guesses import MAX_WORD_LENGTH, MIN_WORD_LENGTH, guess_cost
from tidecast.llm.rows import content_key
from tidecast.llm.scratch import ScratchSpace, broadcast_if_small
from tidecast.llm.words import tokenize_words

# The pattern and minimum value length for each known format.
SECRET_FORMATS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
HEURISTIC_KIND = "credential"
SECRET_KINDS = (*SECRET_FORMATS, HEURISTIC_KIND)

# Common passwords and placeholders, in the order an attacker would try them.
COMMON_PASSWORDS = (
    "password admin secret changeme test example letmein welcome default root user guest login "
    "pass token key api your here none null true false dummy sample placeholder redacted hidden "
    "required iloveyou monkey dragon master hunter shadow sunshine princess football summer winter"
).split()

_NAME_PATTERN = r"(?i:pass(?:word|wd|phrase|wort)|pwd|secret|token|credentials?|(?:api|access|secret)[_-]?key)"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
_CONTEXT_PATTERNS = (
    rf"""{_NAME_PATTERN}["']?(?:[ \t]*(?:=>|:=|[:=])| is:? )[ \t]*{_VALUE_PATTERN}""",
    rf"--{_NAME_PATTERN} +{_VALUE_PATTERN}",
    r"(?i:authorization: *(?:bearer|basic)) +([A-Za-z0-9+/_.=~-]+)",
    r"://[^\s/:@]+:([^\s/@]+)@",
)
_PLACEHOLDER_PATTERN = re.compile(r"\$\{.*|\$[A-Z_]+|\{\{.*|<.*>|%\w+%")
_PATTERNS = [
    *(
        (kind, re.compile(pattern, re.ASCII), min_length)
        for kind, (pattern, min_length) in SECRET_FORMATS.items()
    ),
    *(
        (HEURISTIC_KIND, re.compile(pattern, re.ASCII), 1)
        for pattern in _CONTEXT_PATTERNS
    ),
]
_ANY_PATTERN = "|".join(pattern.pattern for _, pattern, _ in _PATTERNS)
_KEY_ROW_BYTES = 32
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "guess_cost": pa.float64(),
        }
    )
)


def frequent_words(docs: DataFrame, n_words: int = 30_000) -> list[str]:
    """Return the ``n_words`` most frequent words in the deduplicated texts.

    Ties are broken lexicographically. Values in a credential context are not counted, so a password
    keeps its high guess cost however often it has leaked.
    """
    # Keep leaked keys out of the vocabulary: a word must have no digits and occur more than once.
    is_word = when(col("count") > 1, ~col("word").rlike(r"\p{N}"))
    with ScratchSpace(docs.sparkSession, "frequent-words") as scratch:
        counts = (
            _redact_texts(_deduplicate_texts(docs, scratch))
            .select(explode(tokenize_words(col("text"))).alias("word"))
            .where(length("word").between(MIN_WORD_LENGTH, MAX_WORD_LENGTH))
            .groupBy("word")
            .count()
        )
        counts = scratch.store(counts.where(is_word))
        # Filter by the minimum qualifying count first, or every task would send a full top-N list.
        histogram = counts.groupBy("count").agg(count("*")).orderBy(desc("count"))
        min_count = running_total = 0
        for min_count, n_with_count in histogram.limit(n_words).collect():
            if (running_total := running_total + n_with_count) >= n_words:
                break
        top_words = counts.where(col("count") >= min_count).orderBy(
            desc("count"), "word"
        )
        return [row.word for row in top_words.limit(n_words).collect()]


def _deduplicate_texts(docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Deduplicate texts, finding duplicates by digest so that only those need to be shuffled."""
    texts = docs.select("text", content_key("text").alias("key"))
    duplicate_keys = scratch.store(
        texts.groupBy("key").count().where(col("count") > 1).select("key")
    )
    duplicate_keys = broadcast_if_small(
        duplicate_keys, duplicate_keys.count() * _KEY_ROW_BYTES
    )
    deduplicated = (
        texts.join(duplicate_keys, "key", "left_semi").select("text").distinct()
    )
    return (
        texts.join(duplicate_keys, "key", "left_anti")
        .select("text")
        .union(deduplicated)
    )


def _redact_texts(texts: DataFrame) -> DataFrame:
    @arrow_udf("string")
    def redact(batch: pa.Array) -> pa.Array:
        match_mask = pc.match_substring_regex(batch, _ANY_PATTERN).fill_null(False)
        redacted = [_redact_values(text.as_py()) for text in batch.filter(match_mask)]
        return pc.replace_with_mask(batch, match_mask, pa.array(redacted, batch.type))

    return texts.select(redact("text").alias("text"))


def _redact_values(text: str) -> str:
    segments, max_end = [], 0
    for start, end in sorted(
        (end - len(value), end) for _, _, end, value in _find_candidates(text)
    ):
        segments.append(text[max_end:start])
        max_end = max(max_end, end)
    return " ".join([*segments, text[max_end:]])


def scan_secrets(
    docs: DataFrame, words: Sequence[str] = (), min_cost: float = 8.0
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end`` and ``guess_cost`` of every finding.

    Matches of ``SECRET_FORMATS`` are always reported. A value in a credential context is reported
    as ``credential`` if it takes at least ``10 ** min_cost`` guesses and no format match covers it.
    ``words`` lists easy-to-guess words, most frequent first, such as ``frequent_words`` returns.

    Offsets are zero-based code point positions with exclusive ends. Findings are sorted by start,
    then by kind in ``SECRET_KINDS`` order. A null or empty text has no findings. Rows are scanned
    independently, without a shuffle, so duplicate rows and null ids need no special handling.
    """
    ranks = {
        word: rank
        for rank, word in enumerate(dict.fromkeys([*COMMON_PASSWORDS, *words]), 1)
    }

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        match_mask = pc.match_substring_regex(texts, _ANY_PATTERN).to_pylist()
        findings = [
            _find_secrets(texts[row].as_py(), ranks, min_cost) if has_match else []
            for row, has_match in enumerate(match_mask)
        ]
        return pa.array(findings, _SPANS_TYPE)

    return docs.withColumn("secrets", scan("text"))


def _find_candidates(text: str) -> Iterator[tuple[str, int, int, str]]:
    """Yield (kind, start, end, value) for each pattern's leftmost non-overlapping matches."""
    for kind, pattern, min_length in _PATTERNS:
        for match in pattern.finditer(text):
            value = match[match.lastindex]
            if len(value) >= min_length and not _PLACEHOLDER_PATTERN.fullmatch(value):
                yield kind, *match.span(
                    match.lastindex if kind == HEURISTIC_KIND else 0
                ), value


def _find_secrets(text: str, ranks: Mapping[str, int], min_cost: float) -> list[tuple]:
    findings, max_end = [], 0
    candidates = sorted(
        _find_candidates(text),
        key=lambda match: (match[1], SECRET_KINDS.index(match[0])),
    )
    for kind, start, end, value in candidates:
        if kind == HEURISTIC_KIND and end <= max_end:
            continue
        cost = guess_cost(value, ranks) if kind in ("assign", HEURISTIC_KIND) else None
        if kind != HEURISTIC_KIND or cost >= min_cost:
            findings.append((kind, start, end, cost))
            max_end = max(max_end, end)
    return findings
