"""Finding repeated windows of a text table by the content that anchors them.

A window is a fixed number of consecutive units: bytes or words. Each window is filed under the
smallest hash of the short seeds in it, so equal windows are filed together wherever they occur,
and neighbouring windows mostly share their seed. Such a run of windows travels as one string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.near_duplicates import WordHashes, mix
from ledgerflow.llm.texts import text_key
from ledgerflow.session import materialized

#: Windows handled at once within one text; positions in such a part fit into 24 bits.
PART = 1 << 22
_LOW = np.uint64((1 << 24) - 1)
_BASE = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, as many as were needed so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            steps = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
            steps[:, 0] = 1
            self.up, self.down = np.cumprod(steps, axis=1, dtype=np.uint64)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes; those of any two ends give the hash of what lies between."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers.upto(len(values))[0], out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the units from each start up to its end, wherever they stand."""
    return (prefixes[ends] - prefixes[starts]) * _powers.upto(len(prefixes))[1][starts]


@dataclass
class Unit:
    """What windows consist of: ``words`` of a text, or else its bytes."""

    words: bool
    window: int
    seed: int

    def split(self, text: str) -> list[bytes] | bytes:
        """The units of a text; words are runs of characters other than ASCII white space."""
        return text.encode().split() if self.words else text.encode()

    def join(self, units: list[bytes] | bytes) -> bytes:
        """Units as one string."""
        return b" ".join(units) if self.words else units

    def values(self, units: list[bytes] | bytes, hashes: WordHashes) -> np.ndarray:
        """A 64-bit number for each unit."""
        return hashes.of(units) if self.words else _BYTES[np.frombuffer(units, np.uint8)]

    def runs(self, values: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Runs of windows with one seed: first window, end, hash of the seed, its distance from the first."""
        for base in range(0, len(values) - self.window + 1, PART):
            part = values[base : base + PART + self.window - 1]
            prefixes = prefix_hashes(part)
            seeds = mix((prefixes[self.seed :] - prefixes[: -self.seed]) * _powers.upto(len(prefixes))[1][: -self.seed])
            least = (seeds & ~_LOW) | np.arange(len(seeds), dtype=np.uint64)
            width, wide = 1, self.window - self.seed + 1
            while 2 * width <= wide:
                least = np.minimum(least[:-width], least[width:])
                width *= 2
            if width < wide:
                least = np.minimum(least[: width - wide], least[wide - width :])
            at = (least & _LOW).astype(np.int64)
            first = np.flatnonzero(np.diff(at, prepend=-1))
            ends = np.append(first[1:], len(at))
            yield from zip((base + first).tolist(), (base + ends).tolist(), seeds[at[first]].view(np.int64).tolist(), (at[first] - first).tolist(), strict=True)


def repeated_runs(texts: DataFrame, unit: Unit) -> DataFrame:
    """Runs of windows whose seed occurs more than once, as strings.

    ``texts`` comes from :func:`ledgerflow.llm.texts.distinct_texts`. Words must repeat in another
    text, bytes anywhere. Returns text_key, doc (smallest id of the text), seed, first (window),
    n (windows), anchor (units before the seed), run (the string) and run_key.
    """

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                own = [seed for _, _, seed, _ in unit.runs(unit.values(unit.split(text), hashes))]
                found.append(list(set(own)) if unit.words else own)
            rows = np.repeat(np.arange(len(found)), list(map(len, found)))
            values = pa.array([seed for own in found for seed in own], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), values], ["text_key", "seed"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        names = ["text_key", "doc", "seed", "first", "n", "anchor", "run"]
        for batch in batches:
            for key, text, doc, wanted in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                units, wanted = unit.split(text), set(wanted)
                found = [
                    (key, doc, seed, first, end - first, anchor, unit.join(units[first : end + unit.window - 1]))
                    for first, end, seed, anchor in unit.runs(unit.values(units, hashes))
                    if seed in wanted
                ]
                for i in range(0, len(found), 10_000):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found[i : i + 10_000], strict=True)], names)

    found = materialized(texts.select("text_key", "text").mapInArrow(seeds, "text_key binary, seed long"), "seeds")
    # stored first, so that the join can split a seed that very many texts have
    repeated = materialized(found.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("seed"), "repeated-seeds")
    wanted = found.join(repeated, "seed").groupBy("text_key").agg(F.collect_set("seed").alias("seeds"))
    candidates = texts.select("text_key", "text", "first_doc").join(wanted.hint("shuffle_hash"), "text_key")
    schema = "text_key binary, doc long, seed long, first long, n long, anchor long, run binary"
    return materialized(candidates.mapInArrow(runs, schema).withColumn("run_key", F.unhex(F.md5("run"))), "runs")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def distinct_runs(runs: DataFrame) -> DataFrame:
    """Each distinct run once, with its smallest document and number of occurrences.

    Equal runs are combined before the shuffle, so what very many texts share travels once per task.
    """
    own = runs.groupBy("run_key").agg(
        F.min("doc").alias("doc"), F.count(F.lit(1)).alias("occurrences"), F.first("seed").alias("seed"), F.first("anchor").alias("anchor"), F.first("run").alias("run")
    )
    return materialized(own, "distinct-runs")


def contested(runs: DataFrame, larger_than: int = 0, up_to: int = 1 << 62) -> DataFrame:
    """The distinct runs that share their seed with others, if those have that many bytes together."""
    seeds = runs.groupBy("seed").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("run")).alias("size"))
    return runs.join(seeds.filter((F.col("n") > 1) & (F.col("size") > larger_than) & (F.col("size") <= up_to)).select("seed"), "seed")


def cut(documents: DataFrame, texts: DataFrame, unit: Unit, runs: DataFrame, owners: DataFrame, single: DataFrame, owner_of_text: Column) -> DataFrame:
    """Remove repeated windows from all documents, one row per input row.

    ``owners`` has run_key and owner: a text with a larger document id than the owner loses all
    windows of the run. ``single`` has run_key, start and end: windows that the others lose.
    ``owner_of_text`` is the same for whole texts that have exact copies. Returns doc_id, n_units,
    spans (removed units from start up to end, in order and apart) and kept_sha256.
    """
    ranges = single.groupBy("run_key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    # stored first, so that the join can split a run that very many texts have
    known = materialized(owners.select("run_key", "owner").join(ranges, "run_key", "left"), "owners")
    found = runs.select("text_key", "doc", "first", "n", "run_key").join(known, "run_key")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n").alias("end")))
    found = found.withColumn("ranges", F.when(F.col("doc") > F.col("owner"), whole).otherwise(F.col("ranges"))).filter("ranges IS NOT NULL")
    shift = lambda r: F.struct((r["start"] + F.col("first")).alias("start"), (r["end"] + F.col("first") + unit.window - 1).alias("end"))
    spans = found.select("text_key", F.transform("ranges", shift).alias("spans")).groupBy("text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, digests = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                units, gone = unit.split(text), merged([(s["start"], s["end"]) for s in spans or ()])
                edges = [0, *(edge for span in gone for edge in span), len(units)]
                kept = [units[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True) if a < b]
                sizes.append(len(units))
                removed.append([{"start": a, "end": b} for a, b in gone])
                digests.append(hashlib.sha256((b" " if unit.words else b"").join(map(unit.join, kept))).hexdigest())
            kind = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(digests, pa.string()), batch.column(3)], ["text_key", "n_units", "spans", "kept_sha256", "owner"])

    rows = texts.select("text_key", "text", owner_of_text.alias("owner")).join(spans.hint("shuffle_hash"), "text_key", "left")
    rows = rows.select("text_key", "text", "spans", "owner")
    schema = "text_key binary, n_units long, spans array<struct<start:long,end:long>>, kept_sha256 string, owner long"
    left = rows.mapInArrow(remove, schema)
    ids = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"), text_key().alias("text_key"))
    all_gone = (F.col("doc") > F.col("owner")) & (F.col("n_units") >= unit.window)
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_units").alias("end")))
    return ids.join(left, "text_key").select(
        "doc_id",
        "n_units",
        F.when(all_gone, everything).otherwise(F.col("spans")).alias("spans"),
        F.when(all_gone, F.sha2(F.lit(""), 256)).otherwise(F.col("kept_sha256")).alias("kept_sha256"),
    )


def removed_units(spans: str = "spans") -> Column:
    """Number of units in the removed spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
