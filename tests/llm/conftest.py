"""Small document tables with odd rows, shared by the corpus tests. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, doc string, text_key string, row string"


def document_table(spark, rows):
    """Documents (id, text, source) with further columns whose names the operators use themselves."""
    full = [(i, text, "en", source, len(text or ""), "x", "y", "z") for i, text, source in rows]
    return spark.createDataFrame(full, COLUMNS)


@pytest.fixture(scope="session")
def prose():
    """Sentences of random words; equal calls give equal text."""

    def make(seed: int, words: int, letters: str = "abcdefghijklmnop") -> str:
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def odd_documents(prose):
    """Copies, passages that several texts share, repeated rows, missing and empty values, a long text."""
    shared, base = prose(1, 90), prose(2, 160)
    near = base.split()
    near[20] = "changed"
    return [
        (1, base, "a"), (2, base, "b"), (3, " ".join(near), "c"), (3, " ".join(near), "c"),
        (4, f"{prose(3, 60)} {shared} {prose(4, 70)}", "a"), (5, f"{prose(5, 20)}\n{shared}\t{prose(6, 65)}", None),
        (6, f"{shared} {prose(7, 30)} {shared}", "b"), (7, "", "a"), (8, None, "b"), (None, base, "c"), (None, None, None),
        (9, "one two", "a"), (10, "\n \n", "b"), (11, "é€😀 " * 200, "c"), (12, "a" * 1300, "a"), (13, f"{prose(8, 3000)} {base}", "b"),
    ]


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
