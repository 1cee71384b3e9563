"""Benchmark passages in documents: a prefix-filtered join of word windows.

A window of a benchmark item occurs in a document only if its rarest word does, so that word is
looked up first. Its place in the window says where the window must begin, and the window's length
whether there is room for it. What passes is joined with the benchmark's windows on all of its words.

Both tables may be large. Word frequencies and the filter for rare words have a fixed size; all
else is tables that Spark joins. The documents are read twice and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.anchors import merged, removed_units
from ledgerflow.llm.near_duplicates import COUNTERS, WordHashes, mix
from ledgerflow.session import materialized

#: Words in a window; an item with fewer is one window.
WINDOW = 10
#: Numbers of 64 bits in the filter for rare words. It holds ten million windows well; more only cost time.
FILTER_SIZE = 1 << 20

# Letters, digits and all beyond ASCII stay, A-Z in lower case; other ASCII characters part words.
_TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words of a text in lower case (A-Z only), as UTF-8."""
    return (text or "").encode().translate(_TO_WORDS).split()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few hundred texts, which are handled at once."""
    return (batch.slice(i, 500) for batch in batches for i in range(0, batch.num_rows, 500))


def _word_counts(documents: DataFrame) -> np.ndarray:
    """How often words occur in the documents; words share a fixed number of counters by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, n = WordHashes(), np.zeros(COUNTERS, np.int64)
        for part in _parts(batches):
            words = words_of("\n".join(text or "" for text in part.column(0).to_pylist()))
            np.add.at(n, (hashes.of(words) % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], ["counter", "n"])

    counted = documents.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    return counts


def _slots(words: np.ndarray, at: np.ndarray | int, length: int) -> np.ndarray:
    """Bit of the filter for words at a place of windows of some length."""
    place = np.atleast_1d(at).astype(np.uint64) + np.uint64(length << 32)
    return mix(words + place * _STEP) % np.uint64(64 * FILTER_SIZE)


def _windows(benchmark: DataFrame, counts: np.ndarray, size: int) -> DataFrame:
    """Windows of all items: item, window (its words), length, and at and slot of its rarest word."""
    shared = benchmark.sparkSession.sparkContext.broadcast(counts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for item, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                words = words_of(text)
                if not words:
                    continue
                length, values = min(size, len(words)), hashes.of(words)
                often = shared.value[(values % np.uint64(COUNTERS)).astype(np.int64)]
                at = np.lib.stride_tricks.sliding_window_view(often, length).argmin(axis=1)
                slots = _slots(values[np.arange(len(at)) + at], at, length).astype(np.int64)
                windows = [b" ".join(words[i : i + length]) for i in range(len(at))]
                columns = [pa.array([item] * len(at), pa.string()), pa.array(windows, pa.binary()), pa.array(np.full(len(at), length)), pa.array(at), pa.array(slots)]
                yield pa.RecordBatch.from_arrays(columns, ["item", "window", "length", "at", "slot"])

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    return materialized(items.mapInArrow(cut, "item string, window binary, length long, at long, slot long"), "benchmark-windows")


def _candidates(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Places of the documents where a benchmark window may stand: doc_id, text_key, start, end, window.

    Each document has one more row with nothing but its number of words (n_words).
    """
    context = documents.sparkSession.sparkContext
    bits = windows.groupBy(F.expr("slot DIV 64").alias("at")).agg(F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS int)))").alias("bits")).toArrow()
    known = np.zeros(FILTER_SIZE, np.uint64)
    known[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    shapes = [(row["length"], row["at"]) for row in windows.select("length", "at").distinct().collect()]  # as many as places in a window
    shared = context.broadcast(known)

    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    names = ["doc_id", "text_key", "n_words", "start", "end", "window"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in _parts(batches):
            own = list(map(words_of, part.column(2).to_pylist()))
            sizes, words = np.fromiter(map(len, own), np.int64, len(own)), list(chain.from_iterable(own))
            nothing = [pa.nulls(len(own), pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(sizes), *nothing, pa.nulls(len(own), pa.binary())], names)
            values, ends = hashes.of(words), np.cumsum(sizes)
            for length, at in shapes:
                slots = _slots(values[at:], at, length)
                first = np.flatnonzero(shared.value[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1))
                text = np.searchsorted(ends, first, side="right")
                inside = first + length <= ends[text]
                for i in range(0, int(inside.sum()), 10_000):
                    begin, row = first[inside][i : i + 10_000], text[inside][i : i + 10_000]
                    start, windows = begin - (ends - sizes)[row], [b" ".join(words[j : j + length]) for j in begin.tolist()]
                    columns = [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.nulls(len(row), pa.int64())]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(start), pa.array(start + length), pa.array(windows, pa.binary())], names)

    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_key long, n_words long, start long, end long, window binary"
    return materialized(texts.mapInArrow(look_up, schema), "benchmark-candidates")


def _hits(documents: DataFrame, benchmark: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Number of words of every document, and per document with hits the covered spans and the items found."""
    windows = _windows(benchmark, _word_counts(documents), size)
    rows = _candidates(documents, windows)
    found = rows.filter("window IS NOT NULL").join(windows.select("window", "item").distinct(), "window")
    found = found.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("item").alias("items"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"start": a, "end": b} for a, b in merged([(s["start"], s["end"]) for s in own])] for own in batch.column(2).to_pylist()]
            yield batch.set_column(2, "spans", pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))))

    schema = f"doc_id {found.schema['doc_id'].dataType.simpleString()}, text_key long, spans array<struct<start:long,end:long>>, items array<string>"
    return rows.filter("window IS NULL").select("doc_id", "text_key", "n_words"), found.mapInArrow(merge, schema)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Words of every document that lie in a benchmark window, one row per input row.

    Returns doc_id, n_words, spans (covered words from start up to end, in order and apart), items
    (ids of the items found, sorted as text), n_hit and contaminated. A null text has no words; a
    benchmark item without an id covers words but isn't listed; without items nothing is contaminated.
    """
    counted, found = _hits(documents, benchmark, size)
    found = found.withColumnsRenamed({"doc_id": "of", "text_key": "of_text"})
    joined = counted.join(found, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_text")), "left")
    spans, items = F.coalesce("spans", F.array()), F.array_sort(F.coalesce("items", F.array()))
    out = joined.select("doc_id", "n_words", spans.alias("spans"), items.alias("items"))
    return out.withColumn("n_hit", removed_units()).withColumn("contaminated", F.col("n_hit") > 0)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents without those that hold a benchmark window; all columns stay."""
    found = _hits(documents, benchmark, size)[1].select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_text"))
    same = documents["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(documents["text"]) == found["found_text"])
    return documents.join(found, same, "left_anti")
