r"""Pre-tokenize text for byte-level BPE without running a regular expression.

The pieces are exactly the matches of the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A lookup table maps each code point to a character class. Shifted copies of that array resolve the
pattern's lookaheads, which leaves an eight-state finite automaton. Each class defines a transition
function from state to state. Function composition is associative, so a prefix scan computes the
state at every position in a logarithmic number of array operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from mimicwatch.llm.arrays import run_bounds
from mimicwatch.llm.texts import (
    NUM_CODE_POINTS,
    decode_code_points,
    build_character_table,
    is_char_start,
)

# The code points with the Unicode property White_Space.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. The last whitespace character before other text is classified separately from
# its run, and an apostrophe that could start a contraction is classified by the suffix length.
LETTER, NUMBER, SYMBOL, BLANK, LAST_SPACE, LAST_BLANK, QUOTE_ONE, QUOTE_TWO = (
    CLASSES
) = range(8)
# Automaton states. The first four are inside a run of the class with the same number.
IN_LETTERS, IN_NUMBERS, IN_SYMBOLS, IN_BLANKS, LED, CLOSED, ONE_LEFT, TWO_LEFT = (
    STATES
) = range(8)
_START_STATE_BY_CLASS = (
    IN_LETTERS,
    IN_NUMBERS,
    IN_SYMBOLS,
    IN_BLANKS,
    LED,
    CLOSED,
    ONE_LEFT,
    TWO_LEFT,
)


def _next_state(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a character, and whether that character starts a new piece."""
    if state in (ONE_LEFT, TWO_LEFT):
        return (ONE_LEFT if state == TWO_LEFT else CLOSED), False
    run_state = (
        IN_SYMBOLS
        if char_class in (QUOTE_ONE, QUOTE_TWO)
        else _START_STATE_BY_CLASS[char_class]
    )
    if state == LED or (state == run_state and state != CLOSED):
        return run_state, False
    return _START_STATE_BY_CLASS[char_class], True


def _compute_composition_closure(
    generators: list[tuple[int, ...]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the closure of the generators under composition, and its composition table.

    Entry ``[i, j]`` of the table is the index of the function that applies ``i``, then ``j``.
    """
    functions = list(generators)
    seen = set(generators)
    for first in functions:
        unseen = {
            tuple(second[state] for state in first) for second in generators
        } - seen
        functions += sorted(unseen)
        seen |= unseen
    functions = np.array(functions, np.uint8)
    codes = functions.view(np.uint64).ravel()
    order = np.argsort(codes).astype(np.uint16)
    composed = np.ascontiguousarray(functions[:, functions]).view(np.uint64)[..., 0]
    return functions, np.ascontiguousarray(
        order[np.searchsorted(codes[order], composed.T)]
    )


class PreTokenizer:
    """Split text using precomputed character class and transition composition tables."""

    def __init__(self):
        characters = build_character_table()
        self._classes = np.full(NUM_CODE_POINTS, SYMBOL, np.uint16)
        self._classes[np.asarray(pc.utf8_is_alpha(characters))] = LETTER
        self._classes[np.asarray(pc.utf8_is_numeric(characters))] = NUMBER
        self._classes[WHITE_SPACE] = BLANK

        # Each class has a second transition, used at the start of a text, that ignores the state.
        generators = [
            tuple(_next_state(state, char_class)[0] for state in STATES)
            for char_class in CLASSES
        ]
        generators += [
            (_START_STATE_BY_CLASS[char_class],) * len(STATES) for char_class in CLASSES
        ]
        transitions, self._then = _compute_composition_closure(generators)
        is_piece_start = np.ones((len(STATES), len(generators)), bool)
        is_piece_start[:, CLASSES] = [
            [_next_state(state, char_class)[1] for char_class in CLASSES]
            for state in STATES
        ]
        self._opens = is_piece_start[transitions[:, CLOSED]]

    def piece_bounds(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the byte boundaries of all pieces of the UTF-8 texts in ``data``."""
        offsets = run_bounds(is_char_start(data))
        is_text_start = np.zeros(len(offsets) + 2, bool)
        is_text_start[np.searchsorted(offsets, bounds)] = True
        transitions = self._classify(decode_code_points(data), is_text_start)
        transitions[is_text_start[:-3]] += len(CLASSES)
        is_piece_start = np.ones(len(offsets), bool)
        is_piece_start[1:-1] = _lookup_2d(
            self._opens, self._scan(transitions)[:-1], transitions[1:]
        )
        return offsets[is_piece_start]

    def _classify(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        char_classes = self._classes.take(code_points)
        is_blank = char_classes == BLANK
        last_blanks = np.flatnonzero(
            is_blank[:-1] & ~is_blank[1:] & ~is_text_start[1 : len(code_points)]
        )
        char_classes[last_blanks] = np.where(
            code_points[last_blanks] == ord(" "), LAST_SPACE, LAST_BLANK
        )
        quotes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = quotes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            char_classes[matches] = QUOTE_ONE if len(suffix) == 1 else QUOTE_TWO
        return char_classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compute the inclusive prefix scan: recurse on composed pairs, then fill in even positions."""
        if len(transitions) < 2:
            return transitions
        pairs = self._scan(
            _lookup_2d(self._then, transitions[:-1:2], transitions[1::2])
        )
        scanned = transitions.copy()
        scanned[1::2] = pairs
        scanned[2::2] = _lookup_2d(
            self._then, pairs[: (len(transitions) - 1) // 2], transitions[2::2]
        )
        return scanned


def _lookup_2d(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.intp) * table.shape[1] + columns)
