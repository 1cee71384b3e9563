"""Language-model scores of documents by deleted interpolation of word-pair estimates.

The chance of a word after another is a mixture of three estimates: how often the pair occurs
among all pairs with that first word, how often the word occurs at all, and an even share for
each word. How far the pairs can be trusted depends on how often the first word was seen, so
there is a set of weights for every range of that frequency. Expectation-maximisation finds
them on held-out counts: each document in turn is predicted from the counts of all others.

Counts are exact and cover the whole corpus. Documents are read once and kept as batches of
word numbers. A batch asks for each of its distinct words and pairs once, in packed rows that go
to the task that owns their hashes; the totals come back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.near_duplicates import WordHashes, mix
from ledgerflow.llm.texts import bucketed
from ledgerflow.session import materialized

#: Tokens of a batch (a longer document is one batch), and bytes of text whose pairs one task counts.
BATCH_TOKENS, PART_BYTES = 1 << 20, 8 << 20
#: Most bytes of text in one bucket of the stored batches.
BUCKET_BYTES = 256 << 20
#: Hash of the end of a document, which is also what comes before its first word.
END = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)

_BATCH = "batch long, doc_id array<{}>, held_out array<boolean>, sizes array<long>, vocabulary binary, tokens binary"
_SCORES = "doc_id {}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes before all second ones: small numbers take little room."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    """The numbers that :func:`pack` got."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


class Batch:
    """Documents as one row of word numbers, each document closed by an end."""

    def __init__(self, ids: list, held_out: list[bool], sizes: np.ndarray, vocabulary: np.ndarray, tokens: np.ndarray):
        self.ids, self.held_out, self.sizes, self.vocabulary, self.tokens = ids, held_out, sizes, vocabulary, tokens
        self.doc = np.repeat(np.arange(len(sizes)), sizes)
        self.train = ~np.array(held_out, bool)[self.doc]
        # the distinct pairs of a token and the one before it
        self.before = np.append(np.searchsorted(vocabulary, END), tokens[:-1])
        pairs, self.pair = np.unique(self.before * len(vocabulary) + tokens, return_inverse=True)
        self.first, self.second = np.divmod(pairs, len(vocabulary))

    @classmethod
    def of(cls, row: dict) -> Batch:
        """The batch in a row of the stored table."""
        vocabulary = np.cumsum(unpack(row["vocabulary"], np.uint64), dtype=np.uint64)
        return cls(row["doc_id"], row["held_out"], np.array(row["sizes"]), vocabulary, unpack(row["tokens"], np.int32).astype(np.int64))

    def questions(self, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For the words and then for the pairs: keys in order, where they stood, and the part that owns each."""
        words = mix(self.vocabulary)
        for keys in (words, mix(words[self.first] * _STEP + self.vocabulary[self.second])):
            order = np.argsort(keys)
            yield keys[order], order, ((keys[order] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)

    def totals(self, answers: list[dict], parts: int) -> tuple[np.ndarray, np.ndarray]:
        """How often each word and each pair of this batch occurs in all training documents."""
        answers = sorted(answers, key=lambda answer: answer["part"])
        found = np.concatenate([unpack(answer["counts"], np.int64) for answer in answers])
        out = []
        for _, order, _ in self.questions(parts):
            out.append(np.empty(len(order), np.int64))
            out[-1][order], found = found[: len(order)], found[len(order) :]
        return out[0], out[1]


def _read(documents: DataFrame, held_out: Column) -> DataFrame:
    """The documents in batches."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, number, kind = WordHashes(), TaskContext.get().partitionId() << 32, None
        ids, held, sizes, words, waiting = [], [], [], [], 0

        def packed() -> pa.RecordBatch:
            vocabulary, tokens = np.unique(np.concatenate(words), return_inverse=True)
            row = [number, ids, held, sizes, pack(np.diff(vocabulary, prepend=np.uint64(0))), pack(tokens.astype(np.int32))]
            kinds = [pa.int64(), pa.list_(kind), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([value], t) for value, t in zip(row, kinds, strict=True)], ["batch", "doc_id", "held_out", "sizes", "vocabulary", "tokens"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for key, out, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = np.append(hashes.of((text or "").encode().lower().split()), END)
                if ids and waiting + len(found) > BATCH_TOKENS:
                    yield packed()
                    number, ids, held, sizes, words, waiting = number + 1, [], [], [], [], 0
                ids.append(key)
                held.append(out)
                sizes.append(len(found))
                words.append(found)
                waiting += len(found)
        if ids:
            yield packed()

    rows = documents.select("doc_id", F.coalesce(held_out, F.lit(False)), "text")
    return rows.mapInArrow(read, _BATCH.format(rows.schema["doc_id"].dataType.simpleString()))


def _ask(row: dict, parts: int) -> pa.RecordBatch:
    """Distinct words and pairs of a batch with their numbers in training documents, by part."""
    batch, found = Batch.of(row), []
    for kind, (which, (keys, order, part)) in enumerate(zip((batch.tokens, batch.pair), batch.questions(parts), strict=True)):
        counts = np.bincount(which[batch.train], minlength=len(keys))[order].astype(np.int32)
        edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            found.append((row["batch"], int(part[a]) + kind * parts, pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(counts[a:b])))
    kinds = pa.int64(), pa.int64(), pa.binary(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)], ["batch", "part", "keys", "counts"])


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of all words or pairs of each part, for every batch that asked; rows of a part follow each other."""
    for part, group in groupby(_rows(batches), lambda row: row["part"]):
        asked = [(row["batch"], np.cumsum(unpack(row["keys"], np.uint64), dtype=np.uint64), unpack(row["counts"], np.int32)) for row in group]
        distinct, which = np.unique(np.concatenate([keys for _, keys, _ in asked]), return_inverse=True)
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, which, np.concatenate([counts for *_, counts in asked]))
        ends, first = np.cumsum([len(keys) for _, keys, _ in asked]), np.arange(len(asked)) == 0
        answers = [pack(a) for a in np.split(totals[which], ends[:-1])]
        columns = [pa.array([n for n, *_ in asked]), pa.array([part] * len(asked)), pa.array(answers), pa.array(first * (totals > 0).sum()), pa.array(first * totals.sum())]
        yield pa.RecordBatch.from_arrays(columns, ["batch", "part", "counts", "types", "total"])


def _levels(share: np.ndarray) -> np.ndarray:
    """Shares on a logarithmic scale: 0 for none, then four steps for each halving."""
    out = np.zeros(len(share), np.int64)
    some = share > 0
    out[some] = 1 + np.minimum(254, np.rint(-4 * np.log2(share[some])))
    return out


def _range(seen: np.ndarray) -> np.ndarray:
    """Number of the frequency range: 0, 1, 2 to 3, 4 to 7, and so on."""
    return np.frexp(seen.astype(float))[1].astype(np.int64)


def _own(which: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each token, how often its document has the same entry."""
    _, at, count = np.unique(doc * (which.max(initial=0) + 1) + which, return_inverse=True, return_counts=True)
    return count[at]


def _held_out_counts(batch: Batch, words: np.ndarray, pairs: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Training tokens by frequency range and by both estimates, made without their own document."""
    on = batch.train
    tokens, before, pair, doc = batch.tokens[on], batch.before[on], batch.pair[on], batch.doc[on]
    size = np.bincount(doc, minlength=len(batch.sizes))[doc]
    seen = words[before] - _own(before, doc)
    of_pair = (pairs[pair] - _own(pair, doc)) / np.maximum(seen, 1)
    of_word = (words[tokens] - _own(tokens, doc)) / np.maximum(total - size, 1)
    return np.unique(_range(seen) << 16 | _levels(of_pair) << 8 | _levels(of_word), return_counts=True)


def mixture_weights(cells: np.ndarray, counts: np.ndarray, even: float, rounds: int = 200) -> np.ndarray:
    """Weights of the pair, word and even estimates for each frequency range, by expectation-maximisation.

    ``cells`` and ``counts`` are held-out tokens by range and estimates. A range without tokens
    takes the weights of the one below it; no word is ever impossible.
    """
    group, share = cells >> 16, lambda level: np.where(level > 0, 2.0 ** (-(level - 1) / 4), 0.0)
    estimates = np.stack([share(cells >> 8 & 255), share(cells & 255), np.full(len(cells), even)])
    weights = np.full((65, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5  # nothing is known of what follows
    start = weights.copy()
    for _ in range(rounds):
        parts = weights[group].T * estimates
        parts *= counts / parts.sum(axis=0)
        new = start + np.stack([np.bincount(group, part, minlength=65) for part in parts]).T
        new /= new.sum(axis=1, keepdims=True)
        done = np.abs(new - weights).max() < 1e-6
        weights = new
        if done:
            break
    used = np.bincount(group, counts, minlength=65) > 0
    for n in range(2, 65):
        if not used[n]:
            weights[n] = weights[n - 1]
    return weights


def _score(batch: Batch, words: np.ndarray, pairs: np.ndarray, total: int, types: int, weights: np.ndarray) -> list:
    """Columns of the scores of all documents in a batch."""
    seen, known = words[batch.before], words[batch.tokens]
    mixed = weights[_range(seen)]
    chance = mixed[:, 0] * pairs[batch.pair] / np.maximum(seen, 1) + mixed[:, 1] * known / max(total, 1) + mixed[:, 2] / (types + 1)
    starts = np.cumsum(batch.sizes) - batch.sizes
    by_doc = lambda values: np.add.reduceat(values, starts)
    base = np.log10((known + 1) / (total + types + 1))
    return [batch.ids, batch.held_out, batch.sizes, by_doc((known > 0).astype(np.int64)), np.full(len(starts), total), by_doc(base), by_doc(np.log10(chance))]


def document_scores(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every document, one row per input row.

    Words are runs of characters other than ASCII white space, A-Z in lower case; each document
    ends with one more token. The model learns from the documents for which ``held_out`` isn't
    true. Returns doc_id, held_out, n_tokens, n_known (tokens that training documents have),
    train_tokens, base_score (single words, one added to each count) and score. A null text is
    empty. Words are told apart by 64-bit hashes.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    buckets = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + size // BUCKET_BYTES)
    batches = bucketed(_read(documents, held_out).repartition(buckets, "batch"), "batch", buckets, "batches")
    asked = batches.mapInArrow(lambda rows: (_ask(row, parts) for row in _rows(rows)), "batch long, part long, keys binary, counts binary")
    asked = asked.repartition("part").sortWithinPartitions("part")
    answers = materialized(asked.mapInArrow(_answer, "batch long, part long, counts binary, types long, total long"), "totals")
    of_words = answers.filter(F.col("part") < parts).agg(F.sum("types"), F.sum("total")).first()
    types, total = of_words[0] or 0, of_words[1] or 0
    replies = answers.groupBy("batch").agg(F.collect_list(F.struct("part", "counts")).alias("answers"))
    both = batches.join(replies.hint("shuffle_hash"), "batch")

    def held_out_counts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(rows):
            batch = Batch.of(row)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _held_out_counts(batch, *batch.totals(row["answers"], parts), total))), ["cell", "n"])

    # at most 65 ranges of 256 by 256 levels, whatever the size of the corpus
    cells = both.mapInArrow(held_out_counts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    weights = mixture_weights(cells["cell"].to_numpy(), cells["n"].to_numpy(), 1 / (types + 1))

    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rows:
            kind = table.schema.field("doc_id").type.value_type
            for row in table.to_pylist():
                batch = Batch.of(row)
                ids, *columns = _score(batch, *batch.totals(row["answers"], parts), total, types, weights)
                yield pa.RecordBatch.from_arrays([pa.array(ids, kind), *map(pa.array, columns)], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return both.mapInArrow(score, _SCORES.format(documents.schema["doc_id"].dataType.simpleString()))
