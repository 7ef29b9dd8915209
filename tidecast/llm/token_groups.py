"""Executor-side token alignment: run two tokenizers on batches of texts and align their output.

If neither tokenizer produces tokens that span a word and the following space, texts are split at
those boundaries, so a task encodes and aligns each distinct word only once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tidecast.llm.batches import (
    slice_by_size,
    from_byte_buffer,
    to_byte_buffer,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
)

ID_BITS = 32
ID_MASK = (1 << ID_BITS) - 1

_BYTES_PER_CALL = 1 << 14
_WORDS_PER_RUN = 32
_MAX_LEXICON_BYTES = 64 << 20
_SENTENCEPIECE_SPACE = "\u2581"
# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_WHITE_SPACE = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]


@dataclass(frozen=True, repr=False)
class TokenizerPair:
    """Tokenizers A (byte-level BPE JSON) and B (a SentencePiece model that adds a leading space).

    Stores the file contents, so executors do not need access to the files.
    """

    byte_level: str
    pieces: bytes

    @classmethod
    def from_folder(
        cls,
        folder: str | None = None,
        byte_level: str = "byte_bpe_50k.json",
        pieces: str = "piece_bpe_32k.model",
    ) -> TokenizerPair:
        """Load both tokenizer files from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        root = Path(folder or os.environ["TOKENIZER_DIR"])
        return cls((root / byte_level).read_text("utf-8"), (root / pieces).read_bytes())


class _Encoder(NamedTuple):
    """An ``encode`` function for space-prefixed strings, with each id's bytes in ``spellings``."""

    encode: Callable[[list[str]], Iterable[Sequence[int]]]
    spellings: pa.Array
    stops_at_words: bool


def _byte_level_encoder(description: str) -> _Encoder:
    tokenizer = tokenizers.Tokenizer.from_str(description)
    config = json.loads(description)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    byte_decoder = dict(
        enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 0x100)
    )
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    token_bytes = [
        token.translate(byte_decoder).encode("latin-1", "ignore") for token in tokens
    ]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    is_standard &= all(token["special"] for token in config["added_tokens"])

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return _Encoder(
        encode, pa.array(token_bytes), is_standard and not config["normalizer"]
    )


def _sentencepiece_encoder(model: bytes) -> _Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = list(range(processor.get_piece_size()))
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if is_byte
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )
        for piece, is_byte in zip(processor.id_to_piece(ids), processor.is_byte(ids))
    ]

    def encode(texts: list[str]) -> list[list[int]]:
        return processor.encode([text[1:] for text in texts], num_threads=1)

    spans_words = any(map(re.compile(rb"[^ ] ").search, token_bytes))
    return _Encoder(encode, pa.array(token_bytes), not spans_words)


class AlignedBatch:
    """Groups and links for a batch of texts, each stored as indices into the aligned ``words``.

    ``pairs`` holds the distinct linked id pairs, packed with A's id in the upper 32 bits and B's in
    the lower 32. A text has no tokens if it is null, empty or fails to round-trip through either
    tokenizer.
    """

    def __init__(
        self, words: pa.RecordBatch, word_indices: np.ndarray, offsets: np.ndarray
    ) -> None:
        is_valid = (
            segment_sums(words["n_groups"].to_numpy()[word_indices] == 0, offsets) == 0
        )
        self._words = words
        self._uses = word_indices[np.repeat(is_valid, np.diff(offsets))]
        self._offsets = sizes_to_offsets(np.diff(offsets) * is_valid)
        dict_array = pc.dictionary_encode(words["pairs"].values)
        self.pairs = dict_array.dictionary.to_numpy()
        self._pair = dict_array.indices.to_numpy()
        self._n_links = words["n_links"].values.to_numpy()
        self._word_links = words["pairs"].offsets.to_numpy()

    def sizes(self) -> list[np.ndarray]:
        """Count each text's A tokens, B tokens, groups and links."""
        per_word = (self._words[name].to_numpy() for name in ("n_a", "n_b", "n_groups"))
        return [
            *map(self._per_text, per_word),
            self.sum_over_links(np.ones_like(self.pairs)),
        ]

    def sum_over_links(self, pair_values: np.ndarray) -> np.ndarray:
        """Sum a per-pair value over each text's links."""
        return self._per_text(
            segment_sums(pair_values[self._pair] * self._n_links, self._word_links)
        )

    def groups(self) -> pa.Array:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        word_groups = self._words["groups"].take(self._uses)
        return pc.binary_join(pa.ListArray.from_arrays(self._offsets, word_groups), ";")

    def holders(self) -> np.ndarray:
        """Return each pair's document frequency within the batch."""
        distinct_keys, _ = np.unique(self._links()[0], return_counts=True)
        return np.bincount(distinct_keys & ID_MASK, minlength=len(self.pairs))

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, pair and link count for each distinct (text, pair)."""
        keys, n_links = self._links()
        distinct_keys, key_indices = np.unique(keys, return_inverse=True)
        totals = np.zeros_like(distinct_keys)
        np.add.at(totals, key_indices, n_links)
        return distinct_keys >> ID_BITS, self.pairs[distinct_keys & ID_MASK], totals

    def _per_text(self, word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values[self._uses], self._offsets)

    def _links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return packed (text index, pair index) keys and their link counts per distinct word."""
        text_indices = np.repeat(
            np.arange(len(self._offsets) - 1), np.diff(self._offsets)
        )
        word_keys, word_counts = np.unique(
            text_indices << ID_BITS | self._uses, return_counts=True
        )
        word_indices = word_keys & ID_MASK
        n_pairs = np.diff(self._word_links)[word_indices]
        link_indices = concat_ranges(self._word_links[word_indices], n_pairs)
        keys = np.repeat(word_keys - word_indices, n_pairs) | self._pair[link_indices]
        return keys, np.repeat(word_counts, n_pairs) * self._n_links[link_indices]


class Aligner:
    """Aligns batches of texts, reusing word alignments from a size-bounded cache."""

    def __init__(self, pair: TokenizerPair) -> None:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._encoders = _byte_level_encoder(pair.byte_level), _sentencepiece_encoder(
            pair.pieces
        )
        self._by_words = all(encoder.stops_at_words for encoder in self._encoders)
        self._lexicon = _align_words(pa.array([], pa.large_binary()), self._encoders)

    def align(self, texts: pa.Array) -> AlignedBatch:
        """Align each text in full, with a leading space added."""
        words, word_indices, offsets = _distinct_words(texts, self._by_words)
        cache_indices = pc.index_in(words, self._lexicon["word"])
        is_cache_miss = cache_indices.is_null().to_numpy(zero_copy_only=False)
        new_entries = _align_words(words.filter(is_cache_miss), self._encoders)
        aligned = pa.concat_batches(
            [self._lexicon.take(cache_indices.drop_null()), new_entries]
        )
        if self._lexicon.nbytes + new_entries.nbytes <= _MAX_LEXICON_BYTES:
            self._lexicon = pa.concat_batches([self._lexicon, new_entries])
        word_to_row = is_cache_miss.argsort(kind="stable").argsort(kind="stable")
        return AlignedBatch(aligned, word_to_row[word_indices], offsets)


def _distinct_words(
    texts: pa.Array, split_words: bool
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Prepend a space to each text and split it into words, preserving their leading spaces.

    Returns the distinct words, the dictionary index of each occurrence in text order, and each
    text's offset into those indices.
    """
    data, offsets = to_byte_buffer(texts)
    has_text = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][has_text], 0x20)
    offsets = offsets + sizes_to_offsets(has_text)
    is_boundary = np.zeros(len(data) + 1, bool)
    if split_words:
        is_boundary[_find_word_boundaries(data)] = True
        # Keep a trailing space with the preceding word, since B emits no tokens for a lone space.
        is_boundary[offsets[1:][has_text] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    dict_array = pc.dictionary_encode(from_byte_buffer(data, boundaries))
    return (
        dict_array.dictionary,
        dict_array.indices.to_numpy(),
        boundaries.searchsorted(offsets),
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data == 0x20)
    is_whitespace_end = np.isin(np.arange(256), [ws[-1] for ws in _WHITE_SPACE])
    ambiguous = np.flatnonzero(is_whitespace_end[data[spaces - 1]])
    prev_bytes = sum(
        data.take(spaces[ambiguous] - 1 - n, mode="clip") * np.int64(256**n)
        for n in range(3)
    )
    follows_whitespace = [
        prev_bytes % 256 ** len(ws) == int.from_bytes(ws) for ws in _WHITE_SPACE
    ]
    return np.delete(spaces, ambiguous[np.any(follows_whitespace, axis=0)])


def _align_words(words: pa.Array, encoders: Sequence[_Encoder]) -> pa.RecordBatch:
    """Compute each word's groups and links; it has none unless both tokenizers round-trip it."""
    encoded = [_encode_in_runs(words, encoders[0]), _encode(words, encoders[1])]
    is_valid = np.all([is_lossless for *_, is_lossless in encoded], axis=0)
    ids = [token_ids[np.repeat(is_valid, counts)] for token_ids, counts, _ in encoded]
    token_lengths = [
        pc.binary_length(encoder.spellings).to_numpy() for encoder in encoders
    ]
    token_ends = [
        lengths[token_ids].cumsum() for token_ids, lengths in zip(ids, token_lengths)
    ]

    word_ends = sizes_to_offsets(pc.binary_length(words).to_numpy() * is_valid)
    is_boundary = (
        np.bincount(np.concatenate(token_ends), minlength=word_ends[-1] + 1) == 2
    )
    n_boundaries = is_boundary.cumsum()
    groups = [n_boundaries[ends - 1] for ends in token_ends]
    word_offsets = n_boundaries[word_ends]
    pairs, n_links, group_offsets = _count_group_links(ids, groups)
    return pa.record_batch(
        {
            "word": words,
            "n_a": encoded[0][1],
            "n_b": encoded[1][1],
            "n_groups": np.diff(word_offsets),
            "groups": _format_groups(ids, groups, word_offsets),
            "pairs": pa.ListArray.from_arrays(group_offsets[word_offsets], pairs),
            "n_links": pa.ListArray.from_arrays(group_offsets[word_offsets], n_links),
        }
    )


def _encode(
    words: pa.Array, encoder: _Encoder
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened token ids, each word's token count, and whether it round-trips."""
    id_chunks = [np.empty(0, np.int32)]
    counts = np.zeros(len(words), np.int64)
    for chunk in slice_by_size(pc.binary_length(words).to_numpy(), _BYTES_PER_CALL):
        strings = words[chunk].to_numpy(zero_copy_only=False)
        encoded = encoder.encode([word.decode(errors="replace") for word in strings])
        counts[chunk] = list(map(len, encoded))
        id_chunks.append(np.fromiter(chain.from_iterable(encoded), np.int32))
    ids = np.concatenate(id_chunks)
    data, offsets = to_byte_buffer(encoder.spellings.take(ids))
    is_lossless = pc.equal(
        from_byte_buffer(data, offsets[sizes_to_offsets(counts)]), words
    )
    return ids, counts, is_lossless.to_numpy(zero_copy_only=False)


def _encode_in_runs(words: pa.Array, encoder: _Encoder) -> tuple[np.ndarray, ...]:
    """Like ``_encode``, but saves calls by concatenating words where the boundary is preserved."""
    data, offsets = to_byte_buffer(words)
    is_boundary = np.arange(len(offsets)) % _WORDS_PER_RUN == 0
    is_boundary |= ~np.isin(offsets, _find_word_boundaries(data), kind="table")
    if encoder.stops_at_words:
        ids, _, is_lossless = _encode(
            from_byte_buffer(data, offsets[is_boundary]), encoder
        )
        if is_lossless.all():
            token_starts = sizes_to_offsets(
                pc.binary_length(encoder.spellings).to_numpy()[ids]
            )
            return (
                ids,
                np.diff(token_starts.searchsorted(offsets)),
                np.ones(len(words), bool),
            )
    return _encode(words, encoder)


def _count_group_links(
    ids: Sequence[np.ndarray], groups: Sequence[np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return each group's distinct pairs, their link counts, and the group offsets.

    Counts of repeated ids are multiplied instead of enumerating every link, because a single group
    can be very large (for example, a long run of dashes).
    """
    (a_keys, a_counts), (b_keys, b_counts) = (
        np.unique(group_ids << ID_BITS | token_ids, return_counts=True)
        for token_ids, group_ids in zip(ids, groups)
    )
    a_groups = a_keys >> ID_BITS
    n_b = np.bincount(b_keys >> ID_BITS)
    b_indices = concat_ranges(sizes_to_offsets(n_b)[a_groups], n_b[a_groups])
    pairs = np.repeat(a_keys << ID_BITS, n_b[a_groups]) | b_keys[b_indices] & ID_MASK
    n_links = np.repeat(a_counts, n_b[a_groups]) * b_counts[b_indices]
    return pairs, n_links, sizes_to_offsets(np.bincount(a_groups) * n_b)


def _format_groups(
    ids: Sequence[np.ndarray], groups: Sequence[np.ndarray], word_offsets: np.ndarray
) -> pa.Array:
    sort_keys = np.concatenate([2 * groups[0], 2 * groups[1] + 1])
    parts = pa.array(np.concatenate(ids)[sort_keys.argsort(kind="stable")]).cast(
        pa.string()
    )
    levels = {
        ",": sizes_to_offsets(np.bincount(sort_keys)),
        "|": 2 * np.arange(word_offsets[-1] + 1),
        ";": word_offsets,
    }
    for separator, offsets in levels.items():
        parts = pc.binary_join(pa.ListArray.from_arrays(offsets, parts), separator)
    return parts
