"""Encode texts as token ids using a `tokenizers` tokenizer file."""

import codecs
import json
import re
import string
from functools import cached_property
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from pledgemill.llm.pieces import PieceCache
from pledgemill.llm.texts import Texts, build_byte_classes

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_SPACE, _BREAK, _UNSURE, _VISIBLE, _ALPHANUMERIC, _PUNCTUATION = range(6)

# Latin and Cyrillic letters after an optional space, which the pre-tokenizer treats as one word.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE_BYTES = [
    value for value in range(256) if value == 32 or not chr(value).isprintable()
]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(value) if value in _UNPRINTABLE_BYTES else value)
    for value in range(256)
)


class Encoder:
    """A tokenizer that can be broadcast to workers. It adds no special tokens and never truncates.

    Byte-level BPE never merges across word boundaries, so texts are split at those boundaries
    and each distinct word is encoded once. This produces the same ids several times faster.
    Other tokenizers receive the full texts.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._classes = _get_word_boundary_classes(json.loads(self._definition))
        max_token_id = max(Tokenizer.from_str(self._definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        words = texts.cut(self._borders(texts))
        encoded = self._cache.apply(words)
        lengths = np.diff(encoded.offsets[words.firsts]) // self.dtype.itemsize
        return np.frombuffer(encoded.data, self.dtype), lengths

    def _borders(self, texts: Texts) -> np.ndarray:
        """Return a mask of the bytes guaranteed to start a word, regardless of wider context."""
        is_boundary = np.zeros(len(texts.data), bool)
        if self._classes is not None:
            classes = texts.classes(self._classes)
            current_class = classes[:-1]
            next_class = classes[1:]
            same_text = np.ones(len(texts.data) + 1, bool)
            same_text[texts.offsets] = False
            precedes_word = (
                (current_class <= _BREAK) & (next_class >= _VISIBLE) & same_text[1:-1]
            )
            is_boundary[:-1] = precedes_word
            is_boundary[1:] |= precedes_word & (current_class == _BREAK)
            is_boundary[1:] |= (current_class == _ALPHANUMERIC) & (
                next_class == _PUNCTUATION
            )
        return is_boundary

    @cached_property
    def _cache(self) -> PieceCache:
        tokenizer = Tokenizer.from_str(self._definition)
        dtype = self.dtype
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        has_wordlike_added_token = any(
            _PLAIN_WORD_PATTERN.fullmatch(f"{token.content}a") for token in added_tokens
        )
        can_skip_pre_tokenizer = (
            self._classes is not None and not has_wordlike_added_token
        )

        def encode_piece(piece: bytes) -> bytes:
            text = piece.decode(errors="replace")
            if can_skip_pre_tokenizer and _PLAIN_WORD_PATTERN.fullmatch(text):
                # A single word needs no pre-tokenization, which costs 3x as much as the BPE merges.
                byte_level_text = codecs.charmap_decode(
                    piece, "strict", _BYTE_LEVEL_ALPHABET
                )[0]
                ids = [token.id for token in model.tokenize(byte_level_text)]
            else:
                ids = tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype).tobytes()

        return PieceCache(encode_piece)


def _get_word_boundary_classes(definition: dict) -> bytes | None:
    """Return the byte classes used to detect word boundaries, or None if they are unknown."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
    )
    context_flags = ("lstrip", "rstrip", "single_word")
    if not is_byte_level or any(
        token.get(flag) for token in added_tokens for flag in context_flags
    ):
        return None
    ambiguous_bytes = _UNICODE_SPACE_LEAD_BYTES + b"".join(
        token["content"].encode()[:1] for token in added_tokens
    )
    added_token_bytes = b"".join(token["content"].encode() for token in added_tokens)

    def classify(byte: bytes) -> int:
        if byte in ambiguous_bytes or byte in added_token_bytes and not byte.isalnum():
            return _UNSURE
        if byte.isspace():
            return _SPACE if byte == b" " else _BREAK
        if byte.isalnum():
            return _ALPHANUMERIC
        if byte in string.punctuation.encode():
            return _PUNCTUATION
        return _UNSURE if byte.isascii() else _VISIBLE

    return build_byte_classes(classify)
