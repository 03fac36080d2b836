"""Normalize obfuscated spellings, such as homoglyphs and leetspeak, used to evade word filters."""

from __future__ import annotations

import re
import unicodedata

import numpy as np

# For each Latin letter, the lower-case Cyrillic and Greek letters that look like it in either case,
# and its small-capital or stroked forms.
HOMOGLYPHS = {
    "a": "аαɑᴀ",
    "b": "вβʙ",
    "c": "сᴄ",
    "d": "ԁđᴅ",
    "e": "еεᴇ",
    "g": "ɡɢ",
    "h": "нһηʜ",
    "i": "іιıɪ",
    "j": "јᴊ",
    "k": "кκᴋ",
    "l": "ӏłʟ",
    "m": "мμᴍ",
    "n": "пɴ",
    "o": "оοøᴏ",
    "p": "рρᴘ",
    "r": "гʀ",
    "s": "ѕꜱ",
    "t": "тτᴛ",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уγʏ",
    "z": "ζᴢ",
}

# Leetspeak digit substitutions. A 1 can also mean l, which the matcher handles.
DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}

# Leetspeak symbol substitutions, applied only where the symbol is not punctuation.
SYMBOLS = {"@": "a", "$": "s", "!": "i"}

_CONFUSABLES = DIGITS | {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SYMBOL_IN_WORD = re.compile(r"[@$!](?=[@$]?[^\W\d_])(?<!\W!)(?<!^!)")
_DROPPED = 0


class TextNormalizer:
    """Normalizes text and tokenizes it into lower-case words.

    Strips accents and invisible characters, normalizes typographic variants, maps confusables to
    Latin letters, and splits on non-alphanumeric characters.
    """

    def __init__(self) -> None:
        self._table = np.zeros(0, np.uint32)

    def words(self, text: str) -> list[str]:
        normalized = unicodedata.normalize("NFKD", text).casefold()
        normalized = _SYMBOL_IN_WORD.sub(lambda match: SYMBOLS[match[0]], normalized)
        code_points = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
        self._cover(int(code_points.max(initial=0)))
        folded = self._table.take(code_points)
        return folded[folded != _DROPPED].tobytes().decode("utf-32-le").split()

    def _cover(self, max_code_point: int) -> None:
        if new_entries := [
            _fold(chr(cp)) for cp in range(len(self._table), max_code_point + 1)
        ]:
            self._table = np.append(self._table, np.array(new_entries, np.uint32))


def _fold(character: str) -> int:
    category = unicodedata.category(character)
    if category in ("Mn", "Me", "Cf"):
        return _DROPPED
    return ord(_CONFUSABLES.get(character, character) if category[0] in "LMN" else " ")
