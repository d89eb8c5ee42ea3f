"""Split raw text into pre-tokens, the units that no token crosses, and find their boundaries."""

from __future__ import annotations

import re
import sys
import unicodedata
from itertools import product

import numpy as np

from orderlake.llm import texts as tx

# This byte never occurs in UTF-8, so it distinguishes a special token from identical plain text.
SPECIAL_TOKEN_MARKER = b"\xff"

_OTHER, _LETTER, _DIGIT, _SIGN, _APOSTROPHE, _UNSEEN = range(6)
_SAMPLES = {_LETTER: "s", _DIGIT: "7", _SIGN: ".", _APOSTROPHE: "'"}
_KIND_OF_CATEGORY = {"L": _LETTER, "N": _DIGIT, "P": _SIGN, "S": _SIGN}
_END_OF_LATIN = 0x250


class PreTokenizer:
    """The stages of a ``tokenizers.Tokenizer`` pipeline that run before its model.

    Running these stages over a whole corpus would cost as much as encoding it. Instead, this class
    probes the tokenizer for the character classes it splits between, and classifies each character
    on first use. Boundary detection is then vectorized over byte arrays.

    Raises:
        ValueError: if an added token is matched by anything other than its exact text.
    """

    def __init__(self, tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        added_tokens = list(tokenizer.get_added_tokens_decoder().values())
        for token in added_tokens:
            normalized = token.normalized and self._normalizer is not None
            if normalized or token.lstrip or token.rstrip or token.single_word:
                raise ValueError(
                    f"The added token {token.content} depends on the text around it."
                )
        literals = sorted(
            (token.content.encode() for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(
            b"(%s)" % b"|".join(map(re.escape, literals or [SPECIAL_TOKEN_MARKER]))
        )

        split_table = bytearray(256)
        for (left_kind, left_char), (right_kind, right_char) in product(
            _SAMPLES.items(), repeat=2
        ):
            separate_tokens = self._ordinary(left_char) + self._ordinary(right_char)
            split_table[left_kind * _UNSEEN + right_kind] = (
                self._ordinary(left_char + right_char) == separate_tokens
            )
        self._parted = bytes(split_table)
        self._ascii_kinds = bytes(map(self._kind_of, range(128))).ljust(
            256, bytes([_OTHER])
        )
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

        # Fast path: most words are Latin letters after a space and can be mapped per character.
        letters = [
            chr(code_point)
            for code_point in range(_END_OF_LATIN)
            if self._kind_of(code_point) == _LETTER
        ]
        self._spellings = {
            ord(char): b"".join(self._ordinary(char)).decode() for char in letters
        }
        *separate_tokens, last_token = self._ordinary(" s")
        self._spellings[ord(" ")] = last_token.decode().removesuffix(
            self._spellings[ord("s")]
        )
        self._plain_word = re.compile(
            ("" if separate_tokens else " ?") + f"[{''.join(letters)}]+"
        )

    def pre_tokens(self, text: bytes) -> list[bytes]:
        """Pre-tokenize ``text``, prefixing special tokens with ``SPECIAL_TOKEN_MARKER``."""
        parts, tokens = self._special.split(text), []
        if len(parts) == 1 and (match := self._plain_word.fullmatch(text.decode())):
            return [match.string.translate(self._spellings).encode()]
        for index, part in enumerate(parts):
            tokens += (
                [SPECIAL_TOKEN_MARKER + part]
                if index % 2
                else self._ordinary(part.decode())
            )
        return tokens

    def cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the offsets where a flat text buffer can be split without changing its tokens.

        These are the text boundaries and pre-token boundaries, excluding the few that depend on
        more than two characters: next to a combining mark, after an apostrophe or a contraction,
        and inside whitespace.
        """
        is_boundary = _whitespace_boundaries(data, bounds)
        kinds = self._byte_kinds(data)
        split_flags = tx.translate_bytes(
            kinds[:-1] * np.uint8(_UNSEEN) + kinds[1:], self._parted
        )
        is_boundary[1:-1] |= split_flags.view(bool) & (data[1:] & 0xC0 != 0x80)
        for match in self._special.finditer(data.tobytes()):
            is_boundary[match.start() + 1 : match.end()] = False
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def _ordinary(self, text: str) -> list[bytes]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text.encode()] if text else []
        return [piece.encode() for piece, _ in self._splitter.pre_tokenize_str(text)]

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        kinds = tx.translate_bytes(data, self._ascii_kinds).copy()
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            self._kinds[code_point] = self._kind_of(code_point)
        kinds[non_ascii] = np.repeat(
            self._kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return kinds

    def _kind_of(self, code_point: int) -> int:
        """Classify a code point by its Unicode category.

        Fall back to ``_OTHER`` if the tokenizer splits it differently from that class's sample.
        """
        char = chr(code_point)
        if char == _SAMPLES[_APOSTROPHE]:
            return _APOSTROPHE
        kind = _KIND_OF_CATEGORY.get(unicodedata.category(char)[0], _OTHER)
        matches_sample = kind != _OTHER and all(
            len(self._ordinary(context + char + context))
            == len(self._ordinary(context + _SAMPLES[kind] + context))
            for context in map(_SAMPLES.get, (_LETTER, _DIGIT, _SIGN))
        )
        return kind if matches_sample else _OTHER


def _whitespace_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mark whitespace after a visible ASCII character, and spaces before a visible character."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = data == tx.SPACE
    is_boundary[1:-1] = (data[:-1] - np.uint8(0x21) < 0x5E) & (
        is_space | (data - np.uint8(9) < 5)
    )[1:]
    # Non-ASCII whitespace starts with the UTF-8 lead byte C2, E1, E2 or E3.
    is_visible = (data > tx.SPACE) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    is_visible[bounds[bounds < len(data)]] = False
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    return is_boundary
