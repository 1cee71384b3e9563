"""Splitting text into the pieces that a byte-level BPE encodes separately."""

from __future__ import annotations

import re
from collections.abc import Iterator

import regex

# The split pattern that belongs to the vocabularies: each match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters handled at once within one text.
BLOCK = 1_000_000

# For text below U+0250 the same pattern with the letters and numbers written out, which the faster `re` can match.
_LETTERS, _NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
_latin = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^\s{_NUMBERS}{_LETTERS}]+|\s+(?!\S)|\s+"
).findall
_beyond_latin = re.compile("[^\x00-\x1b\x20-ɏ]").search
_any = regex.compile(SPLIT_PATTERN).findall
_gap = re.compile(r"[^\s\x1c-\x1f](?=[ \n])")


def split_pieces(text: str) -> list[str]:
    """All matches of :data:`SPLIT_PATTERN` in the text; together they are the whole text."""
    return _any(text) if _beyond_latin(text) else _latin(text)


def text_blocks(text: str, size: int = BLOCK) -> Iterator[str]:
    """The text in parts of about ``size`` characters, cut only where white space begins.

    No piece goes from other characters into white space, so the pieces of the parts are
    those of the whole text.
    """
    start = 0
    while len(text) - start > size and (cut := _gap.search(text, start + size)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:] if start else text
