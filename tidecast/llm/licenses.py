"""Licence detection using one Aho-Corasick automaton for all notice phrases and SPDX identifier tags.

Matching is word-based, so it ignores case, punctuation and line breaks within a phrase. A word is
a run of ASCII letters, digits and non-ASCII characters. The scan does not require a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    flatten,
    lit,
)
from pyspark.sql.pandas.types import from_arrow_type

from tidecast.llm.license_expressions import RESTRICTION, UNKNOWN, evaluate
from tidecast.llm.rows import with_struct_fields

# Maps common licence notice phrases to their licence family.
NOTICES = {
    "all rights reserved": "reserved",
    "alle rechte vorbehalten": "reserved",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "eclipse public license": "epl",
    "isc license": "isc",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "released into the public domain": "public-domain",
}
IDENTIFIER_TAG = "spdx license identifier"

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_AFTER_TAG = re.compile(r"[ \t]*:?")
_SEPARATORS_TO_SPACES = bytes(
    byte if _WORD.match(chr(byte)) else 32 for byte in range(256)
)
_NOTICE = pa.struct(
    {
        "word": pa.int64(),
        "phrase": pa.string(),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)
_SCAN = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_NOTICE)})


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Add ``n_words``, matched ``notices``, sorted ``licenses`` and the maximum ``restriction``.

    The ``notices`` argument maps phrases (lowercase words separated by single spaces) to labels.
    Each match is listed with the zero-based index of its first ``word``. A match nested in a longer
    one, such as "general public license" after "lesser", has a null restriction. An SPDX identifier
    tag is labelled with the licence families in its expression. A null or empty text has no words,
    and a text without notices has restriction 0. Rows are scanned independently, so duplicate rows
    and null ids need no special handling.
    """
    phrase_labels = dict(notices)

    @arrow_udf(from_arrow_type(_SCAN))
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(phrase_labels)
        for texts in batches:
            yield pa.array(
                [_scan(text.as_py() or b"", automaton) for text in texts], _SCAN
            )

    scanned = with_struct_fields(
        docs, scan_batches(col("text").cast("binary")), _SCAN.names
    )
    max_restriction = coalesce(array_max("notices.restriction"), lit(0.0))
    return scanned.withColumns(
        {
            "licenses": get_distinct_labels(col("notices")),
            "restriction": max_restriction,
        }
    )


def get_distinct_labels(notices: Column) -> Column:
    """Return the sorted, distinct labels from an array of notices."""
    return array_sort(array_distinct(flatten(notices["labels"])))


def _build_automaton(notices: Mapping[str, str]) -> ahocorasick.Automaton:
    """Build an automaton over UTF-8 bytes decoded as Latin-1.

    Phrases are padded with spaces so that only whole words match.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, IDENTIFIER_TAG: UNKNOWN}.items():
        pattern = f" {phrase} ".encode().decode("latin-1")
        automaton.add_word(pattern, (len(pattern), phrase, label))
    automaton.make_automaton()
    return automaton


def _scan(data: bytes, automaton: ahocorasick.Automaton) -> dict:
    lowercased = data.lower()
    words = lowercased.translate(_SEPARATORS_TO_SPACES).split()
    normalized = b" ".join([b"", *words, b""]).decode("latin-1")
    matches = [
        (end + 1 - length, end, *payload)
        for end, (length, *payload) in automaton.iter(normalized)
    ]

    notices = []
    word_index = 0
    prev_start = 0
    max_end = 0
    for start, end, phrase, label in sorted(
        matches, key=lambda match: (match[0], -match[1])
    ):
        word_index += normalized.count(" ", prev_start, start)
        restriction = (
            RESTRICTION.get(label, RESTRICTION[UNKNOWN]) if end > max_end else None
        )
        prev_start, max_end = start, max(max_end, end)
        notices.append(
            dict(
                word=word_index, phrase=phrase, labels=[label], restriction=restriction
            )
        )
    if tags := [notice for notice in notices if notice["phrase"] == IDENTIFIER_TAG]:
        _evaluate_tags(tags, lowercased.decode("latin-1"))
    return {"n_words": len(words), "notices": notices}


def _evaluate_tags(tags: list[dict], text: str) -> None:
    """Update each tag in place from the SPDX expression after it; ``text`` must retain punctuation."""
    word_matches, n_consumed = _WORD.finditer(text), 0
    for tag in tags:
        last_word_index = tag["word"] + IDENTIFIER_TAG.count(" ")
        end = next(islice(word_matches, last_word_index - n_consumed, None)).end()
        n_consumed = last_word_index + 1
        terms = evaluate(text, _AFTER_TAG.match(text, end).end())
        tag.update(labels=sorted(terms.families), restriction=terms.restriction)
