"""Estimate password guess counts by minimum-cost segmentation into patterns (Wheeler, 2016).

Costs are base-10 logarithms of guess counts, so segment costs are additive.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping
from heapq import merge
from math import inf, log10
from typing import NamedTuple

MIN_WORD_LENGTH, MAX_WORD_LENGTH = 3, 24
BRUTE_FORCE = "brute_force"
_CHARACTER_COST = 1.0
# An attacker must also guess which of the five patterns comes next.
_SEGMENT_COST = log10(5)
_N_YEARS = 200
_MAX_WALK_LENGTH = 32

# US keyboard rows as (unshifted, shifted). Each row is offset half a key right of the one above.
_KEYBOARD = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(_KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")
_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_DATE = re.compile(
    rf"{_YEAR}[-/._]?{_MONTH}[-/._]?{_DAY}"
    rf"|(?:{_DAY}[-/._]?{_MONTH}|{_MONTH}[-/._]?{_DAY})[-/._]?(?:{_YEAR}|\d\d)"
)
_REPEAT = re.compile(r"(.{1,16}?)\1+", re.DOTALL)


class Segment(NamedTuple):
    """A span of a password, with its matched pattern and guess cost."""

    start: int
    end: int
    pattern: str
    cost: float


def guess_cost(password: str, word_ranks: Mapping[str, int]) -> float:
    """Return log10 of the estimated guess count, given the frequency ranks of known words."""
    segments = find_min_cost_segments(password, word_ranks)
    return sum(segment.cost for segment in segments) + _SEGMENT_COST * max(
        len(segments) - 1, 0
    )


def find_min_cost_segments(
    password: str, word_ranks: Mapping[str, int]
) -> list[Segment]:
    """Find a password's minimum-cost segmentation in linear time using dynamic programming."""
    # For the first n characters, ``min_costs[n]`` is the cost and ``backpointers[n]`` is the
    # last segment.
    min_costs = [0.0] + [inf] * len(password)
    backpointers = {}

    def update_min_cost(segment: Segment) -> None:
        if (
            cost := min_costs[segment.start] + segment.cost + _SEGMENT_COST
        ) < min_costs[segment.end]:
            min_costs[segment.end], backpointers[segment.end] = cost, segment

    matches = find_pattern_matches(password, word_ranks)
    # Brute force has a constant cost per character, so only the best start needs to be tracked.
    match, brute_start = next(matches, None), 0
    for start in range(len(password)):
        if (
            min_costs[start]
            < min_costs[brute_start] + (start - brute_start) * _CHARACTER_COST
        ):
            brute_start = start
        brute_cost = (start + 1 - brute_start) * _CHARACTER_COST
        update_min_cost(Segment(brute_start, start + 1, BRUTE_FORCE, brute_cost))
        while match and match.start == start:
            update_min_cost(match)
            match = next(matches, None)

    segments, end = [], len(password)
    while end:
        segments.append(backpointers[end])
        end = backpointers[end].start
    return segments[::-1]


def find_pattern_matches(
    password: str, word_ranks: Mapping[str, int]
) -> Iterator[Segment]:
    """Find words, dates, repeats and keyboard walks, sorted by start. Matches may overlap."""
    dates = merge(_match_years(password), _match_dates(password))
    return merge(
        _words(password, word_ranks),
        dates,
        _match_repeats(password, word_ranks),
        _match_keyboard_walks(password),
    )


def _words(password: str, word_ranks: Mapping[str, int]) -> Iterator[Segment]:
    lowercased = password.translate(_LOWER_CASE)
    leet_decoded = lowercased.translate(_LEET_SUBSTITUTIONS)
    for start in range(len(password)):
        for end in range(
            start + MIN_WORD_LENGTH, min(start + MAX_WORD_LENGTH, len(password)) + 1
        ):
            word = lowercased[start:end]
            guesses = (
                word_ranks.get(word)
                or 2 * word_ranks.get(word[::-1], 0)
                or 4 * word_ranks.get(leet_decoded[start:end], 0)
            )
            if guesses:
                yield Segment(
                    start, end, "word", log10(guesses) + _case_cost(password[start:end])
                )


def _case_cost(word: str) -> float:
    if word == word.lower():
        return 0.0
    is_common_casing = word.isupper() or word == word.capitalize()
    return log10(2) * (1 if is_common_casing else len(word))


def _match_years(password: str) -> Iterator[Segment]:
    for match in re.finditer(f"(?=({_YEAR}))", password):
        yield Segment(*match.span(1), "date", log10(_N_YEARS))


def _match_dates(password: str) -> Iterator[Segment]:
    for match in re.finditer(r"(?=(\d[\d/._-]{5,9}))", password):
        start = match.start()
        for end in range(start + 6, match.end(1) + 1):
            if _DATE.fullmatch(password, start, end):
                n_separators = 1 if password[start:end].isdigit() else 4
                yield Segment(start, end, "date", log10(365 * _N_YEARS * n_separators))


def _match_repeats(password: str, word_ranks: Mapping[str, int]) -> Iterator[Segment]:
    for match in _REPEAT.finditer(password):
        cost = guess_cost(match[1], word_ranks) + log10(len(match[0]) / len(match[1]))
        yield Segment(*match.span(), "repeat", cost)


def _match_keyboard_walks(password: str) -> Iterator[Segment]:
    """Yield keyboard walks, scored by start key, length, and each turn's direction and position."""
    moves = [_move(key, next_key) for key, next_key in zip(password, password[1:])]
    for start in range(len(moves)):
        n_turns = 0
        for step in range(start, min(start + _MAX_WALK_LENGTH, len(moves))):
            if moves[step] is None:
                break
            n_turns += step > start and moves[step] != moves[step - 1]
            if (length := step + 2 - start) >= 3:
                guesses = (
                    len(_KEY_POSITIONS)
                    / 2
                    * length
                    * (2 * len(_ADJACENT_KEY_OFFSETS)) ** n_turns
                )
                cost = log10(guesses) + _case_cost(password[start : step + 2])
                yield Segment(start, step + 2, "walk", cost)


def _move(key: str, next_key: str) -> tuple[int, int] | int | None:
    """Return the offset between characters adjacent by code point or on the keyboard, else None."""
    if abs(delta := ord(next_key) - ord(key)) == 1:
        return delta
    if key not in _KEY_POSITIONS or next_key not in _KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = (
        _KEY_POSITIONS[key],
        _KEY_POSITIONS[next_key],
    )
    offset = (next_row - row, next_column - column)
    return offset if offset in _ADJACENT_KEY_OFFSETS else None
