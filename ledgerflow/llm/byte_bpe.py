"""Byte-level BPE as a finite-state transducer, and streaming decoding of token ids.

Encoding. Among the tokens that end at a given byte of a piece exactly one can close the
encoding of the bytes up to there: the one whose neighbour on its left would not have
merged with it. Which one it is depends only on the last few bytes with which a token could
begin and on the closing tokens before them. These are the states of a deterministic
transducer; its transitions are worked out when first needed and then kept. Tokens are
read off from the closing tokens as soon as every way to go on agrees on them.

Decoding. The bytes of the tokens go through a UTF-8 reader that holds back an unfinished
character until its last byte arrives, so ids can be decoded in blocks of any size.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, islice
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from ledgerflow.llm.pieces import BLOCK, split_pieces, text_blocks

#: Entries a worker keeps before it starts afresh: states of the transducer, encoded pieces.
MAX_STATES = 300_000
MAX_PIECES = 400_000
#: Bytes read after which the tokens that are certain by then are emitted.
LOOKAHEAD = 4096
#: How long a worker keeps an encoder that no task uses.
KEEP_SECONDS = 5.0
#: Later than any merge.
NEVER = 1 << 60


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: per line the base64 text of a token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class BpeTransducer:
    """Encodes one piece of text at a time; equal to merging neighbours in order of rank.

    A state is what decides how the encoding goes on after some byte: for every end of the text so
    far with which a token could begin, longest first, that beginning (by its number in the
    vocabulary's prefix tree) and the closing token before it. The last of them is the empty
    beginning, so a state also says which token closes at its byte. States are numbered, and the
    tables below are flat, as a worker keeps hundreds of thousands of them.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self._grow_prefixes()
        self.max_states = max_states
        self._neighbours: dict[tuple[int, int], bool] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._restart()

    def _restart(self) -> None:
        self.starts: list[tuple[int | None, ...]] = [(0, None)]  # by state: beginning, token before it, next beginning, ...
        self.closing: list[int | None] = [None]  # by state
        self.states = {self.starts[0]: 0}
        self.steps: dict[int, int] = {}  # from 256 * state + byte to the next state

    def _grow_prefixes(self) -> None:
        """Number all beginnings of tokens, the empty one being 0.

        ``longer`` leads from a beginning and a byte (as 256 * number + byte) to the next one.
        """
        self.longer: dict[int, int] = {}
        self.depths, self.token_at, self.open = [0], [None], bytearray(b"\1")
        for token, rank in self.ranks.items():
            at = 0
            for byte in token:
                self.open[at] = 1
                step = at << 8 | byte
                if (ahead := self.longer.get(step)) is None:
                    ahead = self.longer[step] = len(self.depths)
                    self.depths.append(self.depths[at] + 1)
                    self.token_at.append(None)
                    self.open.append(0)
                at = ahead
            self.token_at[at] = rank

    def _halves(self, rank: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one."""
        if rank not in self._parts:
            text = self.tokens[rank]
            parts = [text[i : i + 1] for i in range(len(text))]
            while len(parts) > 2:
                at = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], NEVER))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._parts[rank] = (self.ranks[parts[0]], self.ranks[parts[1]])
        return self._parts[rank]

    def _can_follow(self, left: int | None, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together.

        Merges are undone from the latest back. They stay apart unless the pieces that met
        at the border at some time could have merged before the merge undone last.
        """
        if left is None:
            return True
        known = self._neighbours.get((left, right))
        if known is None:
            a, b, before, known = left, right, NEVER, True
            while known:
                known = self.ranks.get(self.tokens[a] + self.tokens[b], NEVER) >= before
                if len(self.tokens[a]) == len(self.tokens[b]) == 1:
                    break
                if a > b:
                    before, a = a, self._halves(a)[1]
                else:  # of equal merges the left one comes first
                    before, b = b + 1, self._halves(b)[0]
            if len(self._neighbours) > 2 * self.max_states:
                self._neighbours.clear()
            self._neighbours[left, right] = known
        return known

    def _step(self, state: int, byte: int) -> int:
        """Work out one transition: the state after this byte."""
        last, starts, longer, neighbours = None, [], self.longer, self._neighbours
        pairs = iter(self.starts[state])
        for at, before in zip(pairs, pairs, strict=True):
            ahead = longer.get(at << 8 | byte)
            if ahead is None:
                continue
            if last is None and (token := self.token_at[ahead]) is not None:
                apart = neighbours.get((before, token))
                if self._can_follow(before, token) if apart is None else apart:
                    last = token
            if self.open[ahead]:
                starts += ahead, before
        key = (*starts, 0, last)
        target = self.states.get(key)
        if target is None:
            target = self.states[key] = len(self.starts)
            self.starts.append(key)
            self.closing.append(last)
        self.steps[state << 8 | byte] = target
        return target

    def _back(self, passed: list[int], end: int) -> Iterator[int]:
        """Where tokens end, from ``end`` back to the start of the states ``passed``."""
        while end > 0:
            yield end
            end -= self.lengths[self.closing[passed[end - 1]]]

    def encode_parts(self, piece: bytes) -> Iterator[list[int]]:
        """Token ids of one piece, in lists; each holds what no later byte can change."""
        if len(self.starts) > self.max_states:
            self._restart()
        state, passed, steps, closing = 0, [], self.steps, self.closing
        for byte in piece:
            state = steps.get(state << 8 | byte) or self._step(state, byte)
            passed.append(state)
            if len(passed) >= LOOKAHEAD:
                ends = (len(passed) - self.depths[at] for at in self.starts[state][::2])
                agreed = set.intersection(*(set(self._back(passed, end)) for end in ends))
                if agreed:
                    yield [closing[passed[end - 1]] for end in self._back(passed, max(agreed))][::-1]
                    del passed[: max(agreed)]
        yield [closing[passed[end - 1]] for end in self._back(passed, len(passed))][::-1]

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece."""
        if len(piece) >= LOOKAHEAD:
            return tuple(chain.from_iterable(self.encode_parts(piece)))
        if len(self.starts) > self.max_states:
            self._restart()
        state, passed, steps = 0, [], self.steps
        for byte in piece:
            state = steps.get(state << 8 | byte) or self._step(state, byte)
            passed.append(state)
        ids, end, lengths, closing = [], len(passed), self.lengths, self.closing
        while end:
            ids.append(token := closing[passed[end - 1]])
            end -= lengths[token]
        return tuple(ids[::-1])


class _Pieces(dict):
    """Encoded pieces by text; a missing piece goes through the transducer.

    When full, the entries become the older half: those still used move back on demand.
    """

    def __init__(self, transducer: BpeTransducer, max_pieces: int = MAX_PIECES):
        super().__init__()
        self.transducer, self.max_pieces, self.older = transducer, max_pieces, {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= self.max_pieces:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece) or self.transducer.encode(piece.encode())
        if len(piece) < 64:
            self[piece] = ids
        return ids


class Utf8Stream:
    """Turns bytes into text as they arrive; an unfinished character waits for its rest."""

    def __init__(self) -> None:
        self.waiting = b""

    def feed(self, data: bytes) -> str:
        """Text of all characters that are complete by now. Invalid bytes raise UnicodeDecodeError."""
        data = self.waiting + data
        cut = len(data)
        for back in range(1, min(4, cut + 1)):
            lead = data[cut - back]
            if lead >= 0xC0:  # first byte of a character of 2, 3 or 4 bytes
                if back < 2 + (lead >= 0xE0) + (lead >= 0xF0):
                    cut -= back
                break
            if lead < 0x80:
                break
        self.waiting = data[cut:]
        return data[:cut].decode()

    def close(self) -> None:
        """Ends the text; raises ValueError if a character is unfinished."""
        if self.waiting:
            raise ValueError("the bytes end within a character")


class ByteBpe:
    """Encodes texts to ids and decodes ids to texts, both in blocks of bounded size."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = BpeTransducer(ranks)
        self.pieces = _Pieces(self.transducer)

    def encode_blocks(self, text: str) -> Iterator[list[int]]:
        """Ids of the text, one list for each block of it."""
        for block in text_blocks(text):
            yield list(chain.from_iterable(map(self.pieces.__getitem__, split_pieces(block))))

    def decode_blocks(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of the ids, in parts; no part ends within a character."""
        stream, ids = Utf8Stream(), iter(ids)
        while block := list(islice(ids, BLOCK)):
            yield stream.feed(b"".join(map(self.transducer.tokens.__getitem__, block)))
        stream.close()


def load_ranks(df: DataFrame, ranks_path: str) -> str:
    """Send the rank file to the executors once; returns the name that tasks open it by."""
    df.sparkSession.sparkContext.addFile(ranks_path)
    return ranks_path.rsplit("/", 1)[-1]


def encode_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every document, one row per input row.

    Returns doc_id, n_tokens, ids (array<int>) and decodes: whether the ids give the text
    again. A null text counts as empty.
    """
    name = load_ranks(documents, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _worker_bpe(name) as bpe:
            for batch in batches:
                for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                    ids, same = [], []
                    for text in part.column(1).to_pylist():
                        found = array("i")
                        for block in bpe.encode_blocks(text or ""):
                            found.extend(block)
                        ids.append(np.frombuffer(found, np.int32) if found else np.empty(0, np.int32))
                        same.append("".join(bpe.decode_blocks(found)) == (text or ""))
                    columns = [part.column(0), pa.array(map(len, ids), pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(same, pa.bool_())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decodes"])

    rows = documents.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids array<int>, decodes boolean"
    return rows.mapInArrow(encode, schema)


def encoding_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Round trip of every document: token count, digest of its ids, digest of the decoded text.

    Returns one row per input row: doc_id, n_tokens, ids_sha256 (ids in decimal, joined by
    one space) and decoded_sha256. A null text counts as empty. Only digests leave the
    tasks; each text is encoded and decoded in blocks.
    """
    name = load_ranks(documents, ranks_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _worker_bpe(name) as bpe:
            decimal = {i: str(i) for i in bpe.transducer.tokens}
            for batch in batches:
                counts, ids_sha, text_sha = [], [], []
                for text in batch.column(1).to_pylist():
                    seen, total, separator = hashlib.sha256(), 0, ""
                    decoded, stream = hashlib.sha256(), Utf8Stream()
                    for ids in bpe.encode_blocks(text or ""):
                        if ids:
                            seen.update((separator + " ".join(map(decimal.__getitem__, ids))).encode())
                            decoded.update(stream.feed(b"".join(map(bpe.transducer.tokens.__getitem__, ids))).encode())
                            total, separator = total + len(ids), " "
                    stream.close()
                    counts.append(total)
                    ids_sha.append(seen.hexdigest())
                    text_sha.append(decoded.hexdigest())
                columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha), pa.array(text_sha)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = documents.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(digest, schema)


_IDLE: dict[str, tuple[ByteBpe, Timer]] = {}


@contextmanager
def _worker_bpe(name: str) -> Iterator[ByteBpe]:
    """This worker's encoder for a rank file.

    The next task finds its caches filled. A worker outlives the stage, so once no task has come for
    ``KEEP_SECONDS``, the encoder goes: other stages need the executor's memory.
    """
    bpe, timer = _IDLE.pop(name, (None, None))
    if timer is not None:
        timer.cancel()
    if bpe is None:
        with open(SparkFiles.get(name), "rb") as file:
            bpe = ByteBpe(parse_ranks(file.read()))
    try:
        yield bpe
    finally:
        timer = Timer(KEEP_SECONDS, _IDLE.pop, (name, None))
        timer.daemon = True
        _IDLE[name] = bpe, timer
        del bpe
        timer.start()
