"""Batch tokenization with the `tokenizers` library, encoding each distinct word only once."""

from __future__ import annotations

import json
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from faretide.llm.arrays import (
    binary_array,
    byte_view,
    concatenate_lists,
    list_array,
    lengths_to_offsets,
    iter_strings,
)

_WORDS_PER_CALL = 256

# It is safe to split between two bytes whose class bitmasks overlap: a visible character followed
# by whitespace, or a letter followed by punctuation.
_VISIBLE_THEN_SPACE, _LETTER_THEN_MARK = 1, 2


def _build_byte_class_table(*char_classes: tuple[str, int]) -> bytes:
    return bytes(
        sum(bit for chars, bit in char_classes if chr(byte) in chars)
        for byte in range(256)
    )


_PRE_SPLIT_CLASSES = _build_byte_class_table(
    (string.ascii_letters + string.digits + string.punctuation, _VISIBLE_THEN_SPACE),
    (string.ascii_letters, _LETTER_THEN_MARK),
)
_POST_SPLIT_CLASSES = _build_byte_class_table(
    (" \n", _VISIBLE_THEN_SPACE), (string.punctuation, _LETTER_THEN_MARK)
)


class CorpusTokenizer:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation.

    Special token strings in the input are encoded as plain text, so documents cannot inject
    control tokens.

    With a plain byte-level BPE, no token spans a word and the whitespace or punctuation after it.
    Texts are split at those boundaries and each distinct segment is encoded once, which is several
    times faster. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(tokenizer_json))

    def encode(self, parts: list[pa.Array]) -> list[pa.ListArray]:
        """Return token ids for each text in each array. Texts must be non-null, valid UTF-8."""
        if self._token_bytes is None:
            return [self._encode_each(texts) for texts in parts]
        segments, offsets = zip(*map(_split_texts, parts))
        dict_array = pa.chunked_array(segments).dictionary_encode().combine_chunks()
        encoded = self._encode_pieces(dict_array.dictionary)
        starts = lengths_to_offsets([len(part) for part in segments])
        return [
            concatenate_lists(encoded, dict_array.indices[start:stop], row_offsets)
            for start, stop, row_offsets in zip(starts, starts[1:], offsets)
        ]

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in iter_strings(texts)
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_pieces(self, segments: pa.Array) -> pa.ListArray:
        """Encode space-prefixed words in batches and all other segments individually."""
        data, offsets = byte_view(segments)
        is_word = (data[offsets[:-1]] == ord(" ")) & (
            _classify_pre_split_bytes(data)[offsets[1:] - 1] > 0
        )
        word_idx = np.flatnonzero(is_word)
        other_idx = np.flatnonzero(~is_word)

        data, offsets = byte_view(segments.take(word_idx))
        word_batches = binary_array(
            data, np.append(offsets[:-1:_WORDS_PER_CALL], len(data))
        )
        ids = self._encode_each(word_batches).flatten()
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        encoded_words = list_array(ids, token_offsets.searchsorted(offsets))

        encoded = pa.concat_arrays(
            [encoded_words, self._encode_each(segments.take(other_idx))]
        )
        return encoded.take(
            np.argsort(np.concatenate([word_idx, other_idx]), kind="stable")
        )


def _bytes_per_token(config: dict) -> np.ndarray | None:
    """Return each token's byte length for a plain byte-level BPE, or None for other tokenizers."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    is_plain_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return lengths


def _classify_pre_split_bytes(data: np.ndarray) -> np.ndarray:
    classes = np.frombuffer(bytearray(data).translate(_PRE_SPLIT_CLASSES), np.uint8)
    # Two-byte characters from U+00C0 upwards are never whitespace.
    classes[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return classes


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into non-empty segments; return the segments and each text's offset into them."""
    data, offsets = byte_view(texts)
    post_split_classes = np.frombuffer(
        data.tobytes().translate(_POST_SPLIT_CLASSES), np.uint8
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _classify_pre_split_bytes(data)[:-1] & post_split_classes[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), boundaries.searchsorted(offsets)
