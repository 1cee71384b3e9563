"""Removal of passages that an earlier document already has, by super-k-mers of words.

Consecutive windows of 50 words that share a minimiser travel to its bucket as one packed
string. Equal strings are combined on the way. In the bucket the windows are unpacked and sorted,
which tells exactly which document has each window first.

A passage that very many different texts embed fills a bucket that is too large for one task. The
windows of such a bucket go where their own content sends them, and are compared there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.anchors import Unit, contested, cut, distinct_runs, merged, repeated_runs
from ledgerflow.llm.texts import distinct_texts
from ledgerflow.session import materialized

#: Words in a window, and in the seeds by which windows are filed.
WINDOW_WORDS, SEED_WORDS = 50, 8
#: Bytes of packed strings whose windows one task sorts at once; larger buckets are taken apart.
BUCKET_BYTES = 2_000_000


def windows_of(run: bytes, window: int) -> Iterator[bytes]:
    """The windows of a packed string, in order."""
    starts = list(accumulate((len(word) + 1 for word in run.split(b" ")), initial=0))
    return (run[start : end - 1] for start, end in zip(starts, starts[window:], strict=False))


def later_windows(bucket: Iterable[tuple[int, bytes, int, bytes]], window: int) -> Iterator[tuple[bytes, int, int]]:
    """Windows that a smaller document of the bucket has too.

    Takes strings as (seed, run_key, doc, run); returns ranges of windows as (run_key, start, end).
    """
    line = sorted((text, doc, key, at) for _, key, doc, run in bucket for at, text in enumerate(windows_of(run, window)))
    later = defaultdict(list)
    for _, same in groupby(line, itemgetter(0)):
        _, least, *_ = next(same)
        for _, doc, key, at in same:
            if doc > least:
                later[key].append((at, at + 1))
    return ((key, start, end) for key, spans in later.items() for start, end in merged(spans))


def _later_apart(strings: DataFrame, window: int) -> DataFrame:
    """The same for strings (run_key, doc, run) of very large buckets, window by window."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2_000) for i in range(0, batch.num_rows, 2_000)):
                found = [(row, at, xxhash.xxh3_128_digest(text)) for row, run in enumerate(part.column(2).to_pylist()) for at, text in enumerate(windows_of(run, window))]
                rows, at, keys = map(pa.array, zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([part.column(0).take(rows), part.column(1).take(rows), at, keys], ["run_key", "doc", "start", "window"])

    windows = materialized(strings.select("run_key", "doc", "run").mapInArrow(unpack, "run_key binary, doc long, start long, window binary"), "windows")
    # stored first, so that the join can split a window that very many strings have
    earliest = materialized(windows.groupBy("window").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).filter("least < most"), "earliest-windows")
    return windows.join(earliest, "window").filter("doc > least").select("run_key", "start", (F.col("start") + 1).alias("end"))


def repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS, seed: int = SEED_WORDS) -> DataFrame:
    """Words of every document in windows that also start in a document with a smaller id.

    One row per input row: doc_id, n_units (words), spans of removed words and kept_sha256 of the
    others, joined by one space. Windows are judged on the input. A null text has no words; null
    ids count as larger than all others; of rows with the same id none comes before the other.
    """
    unit = Unit(words=True, window=window, seed=seed)
    texts = distinct_texts(documents)
    runs = repeated_runs(texts, unit)
    distinct = distinct_runs(runs)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns), strict=True) for batch in batches)
        found = chain.from_iterable(later_windows(bucket, window) for _, bucket in groupby(rows, itemgetter(0)))
        while block := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*block, strict=True)], ["run_key", "start", "end"])

    buckets = contested(distinct, up_to=BUCKET_BYTES).select("seed", "run_key", "doc", "run").repartition("seed").sortWithinPartitions("seed")
    later = buckets.mapInArrow(sort, "run_key binary, start long, end long").unionByName(_later_apart(contested(distinct, larger_than=BUCKET_BYTES), window))
    return cut(documents, texts, unit, runs, distinct.select("run_key", F.col("doc").alias("owner")), later, F.col("first_doc"))
