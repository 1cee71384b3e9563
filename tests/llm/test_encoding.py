"""Encoding and token counts against the libraries that define them, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import time
import weakref

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerflow.llm import byte_bpe
from ledgerflow.llm.byte_bpe import ByteBpe, Utf8Stream, encode_documents, encoding_digests, parse_ranks
from ledgerflow.llm.pieces import SPLIT_PATTERN, split_pieces, text_blocks
from ledgerflow.llm.token_counts import token_counts
from tests.llm.conftest import document_table

TEXTS = ["", "it's 12½ o'clock  \n\n  now\t!", "náive ǅ ʰ ٣ \x1c\x1f\x85 x", "=-" * 3000, " " * 5000 + "a", "<|endoftext|> a<|endoftext|>", "日本語のテキスト🙂🙂"]


@pytest.fixture(scope="module")
def ranks_path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def own_and_reference(ranks_path):
    with open(ranks_path, "rb") as file:
        ranks = parse_ranks(file.read())
    return ByteBpe(ranks), tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encoded(bpe, text):
    return [i for block in bpe.encode_blocks(text) for i in block]


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=80))
def test_ids_equal_the_library_and_decode(own_and_reference, text):
    bpe, reference = own_and_reference
    ids = encoded(bpe, text)
    assert ids == reference.encode_ordinary(text)
    assert "".join(bpe.decode_blocks(ids)) == text


def test_a_full_transducer_starts_afresh(own_and_reference, prose):
    bpe, reference = own_and_reference
    bpe.transducer.max_states, before = 50, bpe.transducer.max_states
    text = prose(9, 400)
    assert encoded(bpe, text) == reference.encode_ordinary(text)
    bpe.transducer.max_states = before


def test_a_worker_keeps_the_encoder_for_the_next_task_but_not_for_good(ranks_path, monkeypatch):
    monkeypatch.setattr(byte_bpe.SparkFiles, "get", lambda name: name)
    monkeypatch.setattr(byte_bpe, "KEEP_SECONDS", 60)
    with byte_bpe._worker_bpe(ranks_path) as bpe:
        first = weakref.ref(bpe)
    del bpe
    monkeypatch.setattr(byte_bpe, "KEEP_SECONDS", 0.1)
    with byte_bpe._worker_bpe(ranks_path) as bpe:
        assert bpe is first()
    del bpe
    until = time.monotonic() + 10
    while first() is not None and time.monotonic() < until:
        time.sleep(0.05)
    assert first() is None


def test_blocks_keep_pieces_whole():
    text = "ab  cd's\n\n ef 12 " * 40
    assert [p for block in text_blocks(text, 30) for p in split_pieces(block)] == split_pieces(text)
    assert "".join(text_blocks(text, 30)) == text


def test_utf8_stream_waits_for_the_rest_of_a_character():
    text, stream = "aé€😀z", Utf8Stream()
    assert "".join(stream.feed(bytes([b])) for b in text.encode()) == text
    stream.feed("€".encode()[:2])
    with pytest.raises(ValueError):
        stream.close()


def test_digests_and_ids_of_a_table(spark, ranks_path, own_and_reference, odd_documents):
    rows = [(i, text, "a") for i, text in enumerate(TEXTS)] + odd_documents
    documents, reference = document_table(spark, rows), own_and_reference[1]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = sorted((str(i), len(ids := reference.encode_ordinary(t or "")), sha(" ".join(map(str, ids))), sha(t or "")) for i, t, _ in rows)
    assert sorted((str(r[0]), *r[1:]) for r in encoding_digests(documents, ranks_path).collect()) == expected
    made = encode_documents(documents, ranks_path).collect()
    assert all(r["decodes"] and len(r["ids"]) == r["n_tokens"] for r in made)
    assert sorted(r["ids"] for r in made) == sorted(reference.encode_ordinary(t or "") for _, t, _ in rows)


def test_token_counts_equal_the_library(spark, tokenizer_dir, odd_documents):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows, library = [(i, text, "a") for i, text in enumerate(TEXTS)] + odd_documents, Tokenizer.from_file(path)
    counts = [(str(i), len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    got = token_counts(document_table(spark, rows), path).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted((*c, c[2] > 512) for c in counts)
    assert token_counts(document_table(spark, rows).limit(0), path).count() == 0
