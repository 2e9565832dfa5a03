"""Splitting of texts into the pieces that byte-level BPE encodes separately."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import regex
from tokenizers import pre_tokenizers

#: Contractions, letters, digits, other signs (each with one leading blank at most), white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SPLIT = regex.compile(SPLIT_PATTERN)
_ADJACENT_SPACE = re.compile(r"\s\s")
_LIBRARY_SPLIT = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)


def split_pieces(text: str) -> list[str]:
    """The matches of the split pattern in order; joined, they give the text.

    Beyond the Latin, Greek and Cyrillic blocks, Unicode versions disagree on a few letters, so
    the tokenizer library's own splitter decides there.
    """
    if text.isascii() or max(text) < "\u0530":
        return _SPLIT.findall(text)
    return [text[a:b] for _, (a, b) in _LIBRARY_SPLIT.pre_tokenize_str(text)]


def blank_separated(text: str) -> tuple[str, list[str]]:
    """The text as a head and a list of parts that each follow one blank.

    No piece reaches from one part into the next: a piece takes white space only before other
    signs. Where two white-space characters meet, that may fail, and the text stays whole.
    """
    if _ADJACENT_SPACE.search(text):
        return text, []
    head, *parts = text.split(" ")
    return head, parts


class PartCache:
    """What each blank-separated part encodes to, kept for the parts seen lately.

    ``encode`` turns a list of distinct pieces into one value for each, and ``total`` adds up
    the values of a part's pieces. Once it would hold more than ``limit``
    parts, or holds ``most_chars`` characters, only those of the current texts stay.
    """

    def __init__(
        self, encode: Callable[[list[str]], list], total: Callable[[Iterable], object], limit: int = 500_000, most_chars: int | None = None
    ):
        self.encode, self.total, self.limit, self.most_chars = encode, total, limit, most_chars
        self.known: dict[str, object] = {}

    def learn(self, parts: Iterable[str]) -> None:
        """Make sure that each of ``parts`` is known; a part stands for a blank and itself."""
        wanted = set(parts)
        missing = wanted.difference(self.known)
        full = len(self.known) + len(missing) > self.limit
        if full or (self.most_chars and sum(map(len, self.known)) > self.most_chars):
            self.known = {part: self.known[part] for part in wanted.difference(missing)}
        plain = [part for part in missing if part.isalpha() and max(part) < "\u0530"]
        self.known.update(zip(plain, self.encode([" " + part for part in plain]), strict=True))
        mixed = {part: split_pieces(" " + part) for part in missing.difference(plain)}
        values = self.of_pieces({piece for pieces in mixed.values() for piece in pieces})
        self.known.update({part: self.total([values[p] for p in pieces]) for part, pieces in mixed.items()})

    def of_pieces(self, pieces: set[str]) -> dict[str, object]:
        """The value of each piece; one that starts with a blank may be known as a part."""
        values = {p: self.known[p[1:]] for p in pieces if p[0] == " " and p[1:] in self.known}
        new = list(pieces.difference(values))
        found = dict(zip(new, self.encode(new), strict=True))
        self.known.update({p[1:]: value for p, value in found.items() if p[0] == " "})
        return values | found

    def encode_texts(self, texts: list[str]) -> list:
        """The total of each text."""
        split = [blank_separated(text) for text in texts]
        self.learn([part for _, parts in split for part in parts])
        heads = [split_pieces(head) for head, _ in split]
        values = self.of_pieces({piece for pieces in heads for piece in pieces})
        look_up = self.known.__getitem__
        return [
            self.total([*map(values.__getitem__, pieces), *map(look_up, parts)])
            for pieces, (_, parts) in zip(heads, split, strict=True)
        ]
