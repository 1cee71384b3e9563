"""Quality rules for documents: clean line by line first, then judge what is left.

Each line is tested on its own for punctuation, navigation and boilerplate. Lines that fail
are removed, and a document that loses too much of its text this way is rejected, as is one
that is too short or repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass, fields
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that count as symbols, and white space between words.
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"

#: What buttons and links of a page say, and words that go with them; a line of nothing else is boilerplate.
BUTTONS = (
    "accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service", "enable javascript", "click here",
    "read more", "sign up", "log in", "subscribe", "skip to content", "share this", "back to top",
)
BESIDE = ("our newsletter", "newsletter", "contact us", "about us", "home", "here", "now", "today", "and", "or", "to", "for")
#: Notices at the foot of a page; a short line that is half or more of one is boilerplate.
NOTICES = ("all rights reserved", "lorem ipsum", "powered by", "todos los derechos reservados", "tous droits réservés", "alle rechte vorbehalten")
_links = re.compile("|".join(BUTTONS), re.IGNORECASE).search
_buttons = re.compile(r"(?:\W*\b(?:" + "|".join(BUTTONS + BESIDE) + r")\b)+\W*", re.IGNORECASE).fullmatch
_notices = re.compile("|".join(NOTICES), re.IGNORECASE).findall
_symbol = re.compile("[#*$%&|<>]").findall
#: Symbols in their ordinary use: with a number, as "and", and before a heading or a list item.
_ordinary = re.compile(r"\$(?= ?\d)|(?<=\d)%|(?<=\d )%|#(?=\d)|(?<=[^\s#*$%&|<>] )&(?= [^\s#*$%&|<>])|(?<=[A-Z])&(?=[A-Z])|^\s*(?:#{1,6}|\*)(?= )").findall
_between_words = re.compile(r"[^\s#*$%&|<>] [*|<>] [^\s#*$%&|<>]").search


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; a share is of words in a line, or of word characters in a text."""

    min_words: int = 10
    max_repeat_share: float = 0.20
    max_symbol_share: float = 0.10
    max_exclamation_share: float = 0.30
    max_stutter_share: float = 0.30
    min_menu_links: int = 3
    max_boilerplate_words: int = 12
    max_lost_share: float = 0.30


@dataclass
class Report:
    """Measures of one text. Words are runs of characters other than ASCII white space."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    n_failed_lines: int


def repeated_words(words: list, size: int = 5) -> int:
    """Words in windows of ``size`` words that occur twice or more in the text."""
    if len(words) <= size:
        return 0
    codes: dict = {}
    word = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    window = word
    for n in range(1, size):  # number the windows of n + 1 words, exactly
        window = window[:-1] * len(codes) + word[n:]
        if n + 1 < size and int(window.max()) > (1 << 62) // len(codes):
            window = np.unique(window, return_inverse=True)[1].astype(np.int64)
    _, which, count = np.unique(window, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[which] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int((np.cumsum(edges) > 0).sum())


def is_boilerplate(line: str, words: int) -> bool:
    """Whether a short line is a button, a link or a notice rather than a sentence that mentions one."""
    if _links(line) and _buttons(line):
        return True
    return 2 * sum(len(notice.split()) for notice in _notices(line)) >= max(1, words)


def line_passes(line: str, rules: Rules) -> bool:
    """Whether a line with at least one word reads like running text."""
    parts = line.split(" ")
    words = len(parts)
    symbols = len(_symbol(line))
    if symbols and symbols > rules.max_symbol_share * words:  # odd punctuation, unless the symbols have a use
        symbols -= sum(len(use.strip()) for use in _ordinary(line))
        if symbols > rules.max_symbol_share * words and not (symbols == 1 and _between_words(line)):
            return False
    if line.count("!") > rules.max_exclamation_share * words and words > 3:
        return False
    if words > 3 and sum(map(eq, parts, islice(parts, 1, None))) > rules.max_stutter_share * words:  # the same word again and again
        return False
    if sum(map(line.count, ("|", " > ", "»", "•", " · "))) >= rules.min_menu_links and line.count(".") < words / 20:  # navigation
        return False
    return words > rules.max_boilerplate_words or not is_boilerplate(line, words)


def clean_text(text: str, rules: Rules = Rules()) -> tuple[str, Report]:
    """The text without the lines that fail, and the verdict on the document."""
    words = text.encode().split()
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(WHITE_SPACE)]
    failed = {line for line in set(filled) if not line_passes(line, rules)}
    repeats = repeated_words(words)
    chars = len(text) - sum(map(text.count, WHITE_SPACE))
    base_failed = len(words) < rules.min_words or repeats > rules.max_repeat_share * len(words)
    lost = sum(len(line) for line in filled if line in failed)
    kept = not base_failed and lost <= rules.max_lost_share * sum(map(len, filled))
    symbols, repeated_lines = sum(map(text.count, SYMBOLS)), len(filled) - len(set(filled))
    report = Report(len(words), chars, symbols, repeated_lines, repeats, base_failed, kept, sum(line in failed for line in filled))
    return "\n".join(line for line in lines if line not in failed) if failed else text, report


_REPORT = ", ".join(f"{f.name} {'boolean' if f.type == 'bool' else 'long'}" for f in fields(Report))


def quality_reports(documents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Measures and verdict of every document, one row per input row.

    Returns doc_id and the fields of :class:`Report`. A null text has no words and fails.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [astuple(clean_text(text or "", rules)[1]) for text in batch.column(1).to_pylist()]
            columns = [pa.array(c) for c in zip(*reports, strict=True)]
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *(f.name for f in fields(Report))])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(judge, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {_REPORT}")


def clean_documents(documents: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that pass, with all their columns; failing lines are gone from ``text``."""
    at, schema = documents.columns.index("text"), documents.schema

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cleaned = [clean_text(text or "", rules) for text in batch.column(at).to_pylist()]
            texts = pa.array([text for text, _ in cleaned], batch.schema.field(at).type)
            yield batch.set_column(at, "text", texts).filter(pa.array([report.kept for _, report in cleaned], pa.bool_()))

    out = documents.mapInArrow(clean, schema)
    return out.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) if "n_chars" in schema.names else out
