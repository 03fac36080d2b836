"""Language-independent text quality features that measure how closely a text resembles prose."""

from __future__ import annotations

import math
import operator
import unicodedata
from collections import Counter

import numpy as np

FEATURES = (
    "capitals_per_letter",
    "digit_share",
    "sentence_mark_share",
    "symbol_share",
    "doubled_mark_share",
    "line_break_share",
    "mean_word_length",
    "short_word_share",
    "lone_symbol_share",
    "commonest_word_share",
    "doubled_word_share",
    "repeated_triple_share",
    "repeated_line_share",
    "unfinished_line_share",
    "shortness",
)

# Common sentence punctuation in Latin and East Asian scripts.
_SENTENCE_MARKS = ".,;:?!'\"()’“”。，、？！"
_SPACE, _LOWER, _UPPER, _DIGIT, _MARK, _SYMBOL = range(6)
# Smoothing term, in words, added to denominators to avoid extreme ratios on very short texts.
_EXTRA_WORDS = 5


class TextStatistics:
    """Computes `FEATURES` over whole texts."""

    def __init__(self) -> None:
        self._classes = np.zeros(0, np.uint8)

    def __call__(self, text: str) -> list[float]:
        """Return feature values in `FEATURES` order, or all NaN if the text has no words."""
        words = text.split()
        if not words:
            return [math.nan] * len(FEATURES)
        classes = self._classify(text)
        counts = np.bincount(classes, minlength=6).tolist()
        is_punct_or_symbol = classes >= _MARK
        boundaries = np.flatnonzero(
            np.diff(classes != _SPACE, prepend=False, append=False)
        )
        word_starts = boundaries[::2]
        word_lengths = boundaries[1::2] - boundaries[::2]
        lines = [line for line in map(str.strip, text.split("\n")) if line]

        n_words = len(words) + _EXTRA_WORDS
        n_visible = len(text) - counts[_SPACE] + 5 * _EXTRA_WORDS
        n_trigrams = max(0, len(words) - 2)
        return [
            counts[_UPPER] / (counts[_UPPER] + counts[_LOWER] + 5 * _EXTRA_WORDS),
            counts[_DIGIT] / n_visible,
            counts[_MARK] / n_visible,
            counts[_SYMBOL] / n_visible,
            np.count_nonzero(is_punct_or_symbol[1:] & is_punct_or_symbol[:-1])
            / n_visible,
            (len(lines) - 1) / n_words,
            min(n_visible / n_words, 20),
            np.count_nonzero(word_lengths <= 3) / n_words,
            np.count_nonzero((word_lengths == 1) & is_punct_or_symbol[word_starts])
            / n_words,
            (max(Counter(words).values()) - 1) / n_words,
            sum(map(operator.eq, words, words[1:])) / n_words,
            (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / n_words,
            1 - len(set(lines)) / len(lines),
            sum(line[-1] not in _SENTENCE_MARKS for line in lines) / (len(lines) + 1),
            1 / math.sqrt(n_words),
        ]

    def _classify(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if new_classes := [
            _classify_character(chr(p))
            for p in range(len(self._classes), int(code_points.max()) + 1)
        ]:
            self._classes = np.append(self._classes, np.array(new_classes, np.uint8))
        return self._classes.take(code_points)


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    category = unicodedata.category(character)[0]
    if category in "LM":
        return _UPPER if character.isupper() else _LOWER
    if category == "N":
        return _DIGIT
    return _MARK if character in _SENTENCE_MARKS else _SYMBOL
