"""Encoding of texts word by word, with frequent words encoded once.

The supported vocabularies never join a single space to the character before
it, unless that is white space or U+2581, which can stand for a space.  A text cut before such spaces therefore encodes to the codes of its parts
in a row, and a worker needs to encode a repeated part only once.
"""

from __future__ import annotations

import array
import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

_CUT = re.compile(r"(?<=[^\s\u2581]) (?=[^\s\u2581])")
_LOOSE = re.compile(r"^[\s\u2581]|[\s\u2581]$")
# How the vocabulary splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def parts(text: str) -> list[str]:
    """The text cut at each space between two other characters; the spaces are
    left out."""
    return _CUT.split(text)


class WordCodes(dict):
    """What ``encode`` gives for the parts of texts.

    The first ``limit`` different words are remembered, which holds nearly all
    frequent ones.  ``lead`` goes before each part but a text's first.
    """

    def __init__(self, encode: Callable[[str], object], lead: str = " ", limit: int = 500_000):
        super().__init__()
        self.encode, self.lead, self.limit = encode, lead, limit

    def __missing__(self, word: str):
        # None marks a word cut at a space beside other white space.
        even = word and not _LOOSE.search(word)
        value = self.encode(self.lead + word) if even else None
        if len(self) < self.limit and len(word) < 64:
            self[word] = value
        return value

    def of(self, text: str) -> list:
        """The values of a text's parts in order."""
        first, *rest = text.split(" ")
        values = list(map(self.__getitem__, rest))
        if None in values or _LOOSE.search(first) or rest and not first:
            first, *rest = parts(text)
            values = [self.encode(self.lead + w) if (v := self[w]) is None else v for w in rest]
        return [self.encode(first), *values]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, in ``folder`` or else in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def piece_model(path: str):
    """A sentencepiece model, loaded once in each Python process."""
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def piece_counts(path: str) -> WordCodes:
    """Numbers of tokens by a sentencepiece model, which adds the space before
    a word itself."""
    model = piece_model(path)
    return WordCodes(lambda text: len(model.encode(text)), lead="")


@lru_cache(maxsize=2)
def byte_pair_ids(path: str) -> WordCodes:
    """Token ids, as little-endian 32-bit integers, by the byte-level vocabulary
    in a file of the tokenizers library.

    The vocabulary's ids are its merge order, so tiktoken gives the same ids in a
    third of the time.  Special tokens written in a text count as such.
    """
    import tiktoken
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    # The file writes visible Latin-1 bytes as themselves, the others from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in piece): n for piece, n in content["model"]["vocab"].items() if piece not in special}
    model = tiktoken.Encoding("byte-pairs", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> bytes:
        plain = not any(s in text for s in special)
        return array.array("I", model.encode_ordinary(text) if plain else
                           model.encode(text, allowed_special="all")).tobytes()

    # A worker's process keeps the words, so they take memory beside its later tasks.
    return WordCodes(encode, limit=100_000)
