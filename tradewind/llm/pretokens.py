"""Cutting text into pre-tokens that byte-level BPE never merges across.

A byte-level tokenizer first splits a text by a pattern in which white space can
only begin a match.  So a run of visible characters with at most one space before
it always holds whole matches, whatever stands around it.  These runs are the
pre-tokens here: each distinct one is encoded once per worker and looked up after
that.  White space is cut exactly as the tokenizer's own pattern cuts it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from typing import Any

#: Characters with Unicode's White_Space property, as a character class.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PRE_TOKEN = re.compile(
    f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
)

#: Distinct pre-tokens that a worker remembers, and the longest one worth remembering.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64

#: Splits a text into pre-tokens; joined, they give the text again.
split_pre_tokens = _PRE_TOKEN.findall


class Remembered(dict):
    """Values by pre-token, worked out on first use.

    It starts afresh when full, which costs time but never changes a value.
    """

    def __init__(self, value_of: Callable[[str], Any], most: int = REMEMBERED) -> None:
        super().__init__()
        self._value_of = value_of
        self._most = most

    def __missing__(self, pre_token: str) -> Any:
        value = self._value_of(pre_token)
        if len(pre_token) <= LONGEST_REMEMBERED:
            if len(self) >= self._most:
                self.clear()
            self[pre_token] = value
        return value


#: The split pattern of byte-level BPE, as published with the vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _byte_of() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes follow from
    character 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer file of the ``tokenizers`` library.

    ``segments`` cuts a text at the strings of special tokens, which the library
    turns into one id each wherever they stand in a text.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        spec = json.loads(self.library.to_str())
        before = spec["pre_tokenizer"] or {}
        if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        added = spec["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} has added tokens that take in their surroundings")
        self.special = {t["content"]: t["id"] for t in added}
        strings = sorted(self.special, key=len, reverse=True)
        self.ids = self._fast_ids(spec["model"]) or self._library_ids
        self._cut = re.compile("(" + "|".join(map(re.escape, strings)) + ")") if strings else None

    def _library_ids(self, pre_token: str) -> list[int]:
        return self.library.encode(pre_token, add_special_tokens=False).ids

    def _fast_ids(self, model: dict) -> Callable[[str], list[int]] | None:
        """Encoding by merge ranks, which is several times faster for short strings.

        Only for vocabularies whose ids follow the order of their merges; those give the
        same ids either way.
        """
        import tiktoken

        vocabulary = {t: i for t, i in model["vocab"].items() if t not in self.special}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        merged = [vocabulary.get("".join(pair), -1) for pair in pairs]
        if any(a >= b for a, b in zip(merged, merged[1:], strict=False)) or len(merged) + 256 != len(vocabulary):
            return None
        byte = _byte_of()
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}
        return tiktoken.Encoding(
            "byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def segments(self, text: str) -> list[str]:
        """Ordinary text at even places, special strings at odd ones."""
        return self._cut.split(text) if self._cut else [text]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> ByteLevelTokenizer:
    return ByteLevelTokenizer(path)
