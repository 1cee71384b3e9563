"""Removal of long byte strings that occur more than once, by sorting suffixes.

Strings that could be equal meet in a bucket (see :mod:`ledgerflow.llm.anchors`). There, a merge
sort puts the suffixes in order. To compare two suffixes it finds how far they agree by binary
search on the hashes of their beginnings, so a comparison takes the logarithm of that length.
Neighbours in the order that agree over the whole length are repeats; their bytes are compared
once more, so a hash collision can't remove anything.

A passage that very many different texts embed has a seed that very many strings share. Such a
bucket is too large for one task, so its strings are taken apart instead: each of their windows
goes where its own content sends it, and is counted there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.anchors import _BYTES, Unit, contested, cut, distinct_runs, prefix_hashes, repeated_runs, span_hashes
from ledgerflow.llm.near_duplicates import mix
from ledgerflow.llm.texts import distinct_texts
from ledgerflow.session import materialized

#: Bytes that must repeat, and bytes of the seeds by which strings are filed.
WINDOW_BYTES, SEED_BYTES = 400, 32
#: Bytes of strings whose suffixes are sorted at once; strings of one seed that have more are taken apart.
SORT_BYTES = 2_000_000


class SuffixSorter:
    """Sorts suffixes of one text within given groups, looking ``length`` bytes far."""

    def __init__(self, text: bytes, length: int):
        self.text, self.length = text, length
        self.bytes = np.frombuffer(text, np.uint8)
        self.prefixes = prefix_hashes(_BYTES[self.bytes])

    def _agree(self, a: np.ndarray, b: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return span_hashes(self.prefixes, a, a + size) == span_hashes(self.prefixes, b, b + size)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that the suffixes at a and b have in common, up to ``length``."""
        out = np.full(len(a), self.length)
        differ = np.flatnonzero(~self._agree(a, b, self.length))
        a, b, known = a[differ], b[differ], np.zeros(len(differ), np.int64)
        for step in (1 << n for n in reversed(range(self.length.bit_length()))):
            tried = np.minimum(known + step, self.length)
            known = np.where(self._agree(a, b, tried), tried, known)
        out[differ] = np.minimum(known, self.length - 1)
        return out

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix a comes before suffix b, or is equal where ``or_equal``."""
        common = self.common(a, b)
        at = np.minimum(common, self.length - 1)
        return np.where(common == self.length, or_equal, self.bytes[a + at] < self.bytes[b + at])

    def sort(self, suffixes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Merge sort within groups; ``groups`` is ascending and as long as ``suffixes``.

        Each round merges neighbouring runs: a suffix moves by the number of suffixes in the other
        run that come before it, found by binary search for all suffixes at once.
        """
        start = np.searchsorted(groups, groups)
        end = np.searchsorted(groups, groups, side="right")
        place, order, width = np.arange(len(suffixes)) - start, suffixes.copy(), 1
        while width < (end - start).max(initial=0):
            run = place // width
            low = np.minimum(start + (run ^ 1) * width, end)
            high, first, right = np.minimum(low + width, end), low.copy(), run % 2 == 1
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                later = self.before(order[middle], order[open_], right[open_])
                low[open_] = np.where(later, middle + 1, low[open_])
                high[open_] = np.where(later, high[open_], middle)
            target = start + (run - right) * width + place - run * width + low - first
            merged_order = np.empty_like(order)
            merged_order[target] = order
            order, width = merged_order, 2 * width
        return order

    def repeats(self, suffixes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Which bytes start a string of full length that starts elsewhere in the group as well.

        A suffix whose beginning has a hash of its own can't repeat, and isn't sorted.
        """
        key = mix(groups.astype(np.uint64)) ^ span_hashes(self.prefixes, suffixes, suffixes + self.length)
        _, which, count = np.unique(key, return_inverse=True, return_counts=True)
        suffixes, groups = suffixes[count[which] > 1], groups[count[which] > 1]
        order = self.sort(suffixes, groups)
        a, b = order[:-1], order[1:]
        same = (groups[:-1] == groups[1:]) & self._agree(a, b, self.length)
        a, b = a[same], b[same]
        line = np.lexsort((a, b - a))  # neighbours that move on together are compared in one go
        a, b = a[line], b[line]
        breaks = np.append(np.flatnonzero((np.diff(a, prepend=-2) != 1) | (np.diff(b, prepend=-2) != 1)), len(a))
        found = np.zeros(len(self.text), bool)
        for first, last in pairwise(breaks):
            i, j, n = int(a[first]), int(b[first]), int(last - first)
            if self.text[i : i + n + self.length - 1] == self.text[j : j + n + self.length - 1]:
                found[i : i + n] = found[j : j + n] = True
            else:  # a collision: one by one
                for k in range(n):
                    if self.text[i + k : i + k + self.length] == self.text[j + k : j + k + self.length]:
                        found[[i + k, j + k]] = True
        return found


def _sort_bucket(rows: list[tuple[bytes, int, int, bytes]], length: int) -> Iterator[tuple[bytes, int, int]]:
    """Repeated windows of strings (run_key, seed, anchor, run), as ranges within each string."""
    sorter = SuffixSorter(b"".join(run for *_, run in rows), length)
    sizes = np.array([len(run) for *_, run in rows])
    counts, bases = sizes - length + 1, np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(rows)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    # equal windows have their seed at the same distance, so only those are compared
    seed = np.unique(np.array([r[1] for r in rows]), return_inverse=True)[1][owner]
    group = seed * length + np.array([r[2] for r in rows])[owner] - at
    line = np.argsort(group, kind="stable")
    found = sorter.repeats((bases[owner] + at)[line], group[line])
    for row, base, count in zip(rows, bases, counts, strict=True):
        edges = np.flatnonzero(np.diff(found[base : base + count].astype(np.int8), prepend=0, append=0))
        yield from ((row[0], int(a), int(b)) for a, b in zip(edges[::2], edges[1::2], strict=True))


def _dealt_by_seed(strings: DataFrame) -> DataFrame:
    """Strings with all those of one seed in one partition, one after the other.

    Dealt by a hash of the seed: Spark leaves out a repartition by the very key of the join before
    it. If that join becomes a broadcast while it runs, its rows are then read as they were written.
    """
    return strings.repartition(F.xxhash64("seed")).sortWithinPartitions("seed")


def _repeats_apart(strings: DataFrame, length: int) -> DataFrame:
    """Repeated windows of strings (run_key, run), each counted on its own: run_key, start and end."""

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                runs = part.column(1).to_pylist()
                counts = [len(run) - length + 1 for run in runs]
                keys = pa.array([xxhash.xxh3_128_digest(run[i : i + length]) for run, n in zip(runs, counts, strict=True) for i in range(n)], pa.binary())
                at = pa.array(np.concatenate([np.arange(n) for n in counts]))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(np.repeat(np.arange(len(runs)), counts))), at, keys], ["run_key", "start", "window"])

    windows = materialized(strings.select("run_key", "run").mapInArrow(take_apart, "run_key binary, start long, window binary"), "windows")
    # stored first, so that the join can split a window that very many strings have
    repeated = materialized(windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("window"), "repeated-windows")
    return windows.join(repeated, "window").select("run_key", "start", (F.col("start") + 1).alias("end"))


def repeated_bytes(documents: DataFrame, length: int = WINDOW_BYTES, seed: int = SEED_BYTES) -> DataFrame:
    """Bytes of every document that lie in a string of ``length`` bytes which also starts elsewhere.

    One row per input row: doc_id, n_units (bytes of the UTF-8 text), spans of removed bytes and
    kept_sha256 of the others. All occurrences go, also those within one document. Strings are
    judged on the input. A null text is empty.
    """
    unit = Unit(words=False, window=length, seed=seed)
    texts = distinct_texts(documents)
    runs = repeated_runs(texts, unit)
    distinct = distinct_runs(runs)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ranges(rows: list) -> pa.RecordBatch:
            found = list(_sort_bucket(rows, length))
            columns = list(zip(*found, strict=True)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()), strict=True)], ["run_key", "start", "end"])

        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if size > SORT_BYTES and row[1] != rows[-1][1]:
                    yield ranges(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield ranges(rows)

    buckets = _dealt_by_seed(contested(distinct, up_to=SORT_BYTES).select("run_key", "seed", "anchor", "run"))
    single = buckets.mapInArrow(sort, "run_key binary, start long, end long").unionByName(_repeats_apart(contested(distinct, larger_than=SORT_BYTES), length))
    nobody, all_ = F.lit((1 << 63) - 1), F.lit(-(1 << 63) + 1)
    owners = distinct.select("run_key", F.when(F.col("occurrences") > 1, all_).otherwise(nobody).alias("owner"))
    return cut(documents, texts, unit, runs, owners, single, F.when(F.col("copies") > 1, all_).otherwise(nobody))
