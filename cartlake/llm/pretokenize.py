r"""Regex-free pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

The pieces are identical to the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's lookahead. Each class defines a
transition function of a small finite automaton. Function composition is associative, so a vectorized prefix scan
yields the state before every code point. That state and the class determine whether a piece starts there.
"""

import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlake.llm.texts import TextBlock

# Code points with the Unicode White_Space property.
_WHITE_SPACE = [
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
# Contraction suffixes that form a single piece with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. The last whitespace before other text is LEADING_BLANK if it is U+0020, otherwise LAST_SPACE.
# An apostrophe followed by a one- or two-letter contraction suffix is QUOTE_1 or QUOTE_2 respectively.
_CLASSES = (
    _LETTER,
    _NUMBER,
    _OTHER,
    _SPACE,
    _LEADING_BLANK,
    _LAST_SPACE,
    _QUOTE_1,
    _QUOTE_2,
    _END,
) = range(9)
# Automaton states. The first four represent a run of the character class with the same value.
_STATES = (
    _IN_LETTERS,
    _IN_NUMBER,
    _IN_OTHER,
    _IN_SPACE,
    _AFTER_BLANK,
    _CLOSED,
    _OWES_1,
    _OWES_2,
) = range(8)

_END_OF_TEXT = sys.maxunicode + 1


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a code point of `char_class`, and whether that code point starts a piece."""
    if char_class == _END:
        return _CLOSED, False
    if char_class == _LETTER and state in (_OWES_1, _OWES_2):
        return (_CLOSED if state == _OWES_1 else _OWES_1), False
    if char_class in (_QUOTE_1, _QUOTE_2):
        if state in (_IN_OTHER, _AFTER_BLANK):
            return _IN_OTHER, False
        return (_OWES_1 if char_class == _QUOTE_1 else _OWES_2), True
    if char_class in (_LEADING_BLANK, _LAST_SPACE):
        return (_AFTER_BLANK if char_class == _LEADING_BLANK else _CLOSED), True
    return char_class, state not in (char_class, _AFTER_BLANK)


class PreTokenizer:
    """Finds piece boundaries using lookup tables for character classes, transition functions and their compositions."""

    def __init__(self):
        self._class_of = _code_point_classes()
        class_transitions = [
            tuple(_transition(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        functions = _composition_closure(class_transitions)
        self._function_of = np.array(
            [functions.index(function) for function in class_transitions], np.uint16
        )
        self._composed = np.array(
            [functions.index(_compose(*pair)) for pair in product(functions, repeat=2)],
            np.uint16,
        )
        self._functions = len(functions)
        self._constants = sum(len(set(function)) == 1 for function in functions)
        self._starts_piece = np.array(
            [
                _transition(f[_CLOSED], char_class)[1]
                for f, char_class in product(functions, _CLASSES)
            ]
        )

    def boundaries(self, texts: TextBlock) -> np.ndarray:
        """Return the starting byte offset of each piece, followed by the end offset of the last one."""
        byte_offsets = np.flatnonzero(texts.starts_character())
        text_boundaries = np.searchsorted(byte_offsets, texts.offsets)
        classes = self._classes(
            np.insert(texts.code_points(), text_boundaries, _END_OF_TEXT)
        )
        prefix_functions = self._scan(self._function_of.take(classes))[:-1]
        is_start = self._starts_piece.take(
            prefix_functions * len(_CLASSES) + classes[1:]
        )
        return np.append(
            byte_offsets[np.flatnonzero(is_start[classes[1:] != _END])], len(texts.data)
        )

    def _classes(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._class_of.take(code_points)
        last_spaces = np.flatnonzero((classes[:-1] == _SPACE) & (classes[1:] < _SPACE))
        classes[last_spaces] = np.where(
            code_points[last_spaces] == ord(" "), _LEADING_BLANK, _LAST_SPACE
        )
        quotes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = [
                code_points.take(quotes + offset, mode="clip") == ord(letter)
                for offset, letter in enumerate(suffix, 1)
            ]
            classes[quotes[np.logical_and.reduce(matches)]] = (
                _QUOTE_1 if len(suffix) == 1 else _QUOTE_2
            )
        return classes

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute prefix compositions in place. Constant functions are already final, so a few passes suffice."""
        stride = 1
        while functions.max() >= self._constants:
            functions[stride:] = self._composed.take(
                functions[:-stride] * self._functions + functions[stride:]
            )
            stride *= 2
        return functions


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _composition_closure(generators: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return the closure of `generators` under composition, with constant functions first."""
    closure = set(generators)
    while (
        new_functions := {_compose(*pair) for pair in product(closure, generators)}
        - closure
    ):
        closure |= new_functions
    return sorted(closure, key=lambda function: (len(set(function)), function))


def _code_point_classes() -> np.ndarray:
    """Classify every code point as letter, number, space or other, using Arrow's Unicode tables."""
    code_points = np.r_[0:0xD800, 0xE000:_END_OF_TEXT].astype("<u4")
    unicode_text = TextBlock.of(pa.array([code_points.tobytes().decode("utf-32-le")]))
    offsets = np.append(
        np.flatnonzero(unicode_text.starts_character()), len(unicode_text.data)
    )
    chars = unicode_text.cut_at(offsets).cast(pa.large_string())
    classes = np.full(_END_OF_TEXT + 1, _OTHER, np.uint8)
    classes[code_points[pc.utf8_is_alpha(chars).to_numpy(zero_copy_only=False)]] = (
        _LETTER
    )
    classes[code_points[pc.utf8_is_numeric(chars).to_numpy(zero_copy_only=False)]] = (
        _NUMBER
    )
    classes[_WHITE_SPACE] = _SPACE
    classes[_END_OF_TEXT] = _END
    return classes
