"""Normalise a text and split it into the words that a byte-level BPE tokenizer encodes."""

from __future__ import annotations

import json
import re
import unicodedata

from tokenizers import Tokenizer, models

# Byte-level encoding maps printable bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHER_BYTES = dict(enumerate(sorted(set(range(0x100)) - _PRINTABLE_BYTES), 0x100))

# The split regex that a ByteLevel step applies when ``use_regex`` is set.
_BYTE_LEVEL_RULE = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"

# Latin, Greek, Cyrillic and general punctuation, which are stable across recent Unicode versions.
_FAST_PATH_CHARS = "".join(map(chr, [*range(0x530), *range(0x1E00, 0x2070)]))
_SLOW_PATH_PATTERN = re.compile(f"[^{re.escape(_FAST_PATH_CHARS)}]")
_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


def decode_byte_level(token: str) -> bytes:
    """Decode a byte-level token string to its raw bytes."""
    return token.translate(_OTHER_BYTES).encode("latin-1")


class Pretokenizer:
    """Split text into the same words as the ``tokenizers`` library.

    Common steps run several times faster with Python's string functions. This fast path is limited
    to texts made up of ``_FAST_PATH_CHARS``, since Python and the library may use different Unicode
    versions.
    """

    def __init__(self, spec: dict):
        self._library = Tokenizer.from_str(json.dumps(spec))
        self._library.model = models.BPE()
        steps = _list_steps(spec["normalizer"], "normalizers")
        if not self._library.pre_tokenizer.pre_tokenize_str(" \t\n"):
            steps = [step for step in steps if step != _COLLAPSE_WHITESPACE_STEP]
        self._folds = steps == [{"type": "NFC"}, {"type": "Lowercase"}]
        self._rule = (
            _build_split_pattern(spec["pre_tokenizer"])
            if self._folds or not steps
            else None
        )

    def words(self, text: str) -> list[str]:
        if self._rule is None or _SLOW_PATH_PATTERN.search(text):
            return self._library_words(text)
        if self._folds:
            # The library lowercases each character independently, so avoid the final-sigma form.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self._rule.findall(text)

    def _library_words(self, text: str) -> list[str]:
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        pretokens = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [decode_byte_level(token).decode() for token, _ in pretokens]


def _list_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _build_split_pattern(pre_tokenizer: dict) -> re.Pattern | None:
    """Compile the word regex for the fast path, or return None if the steps are unsupported."""
    match _list_steps(pre_tokenizer, "pretokenizers"):
        case [{"use_regex": True, "add_prefix_space": False}]:
            pattern = _BYTE_LEVEL_RULE
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"use_regex": False, "add_prefix_space": False},
        ] if re.fullmatch(r"(\[\^?(\\s|\\p\{[LN]\})+\]|[\w'|+])+", pattern):
            pass
        case _:
            return None
    char_classes = {
        r"\p{L}": lambda char: unicodedata.category(char)[0] == "L",
        r"\p{N}": lambda char: unicodedata.category(char)[0] == "N",
        r"\s": lambda char: char.isspace() and not "\x1c" <= char <= "\x1f",
    }
    for char_class, predicate in char_classes.items():
        pattern = pattern.replace(
            char_class,
            re.escape(
                "".join(filter(predicate, _FAST_PATH_CHARS + _FAST_PATH_CHARS.lower()))
            ),
        )
    return re.compile(pattern)
