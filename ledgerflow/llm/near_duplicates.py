"""Near-duplicate documents by weighted MinHash (BagMinHash) over five-word shingles.

A text is a bag of shingles: a shingle that occurs twice weighs twice as much. Each shingle
throws points into the registers of the signature by Poisson processes, one for each doubling
of its weight: a point at height u counts if u is below the weight. A register keeps the
earliest time. Two texts agree in a register with a chance equal to their weighted Jaccard
similarity, and points later than the time by which all registers are filled are never made.

Texts that agree in a whole band of registers are candidates. In each band's bucket one text
leads and is compared with the members of other classes, on the bags themselves: the one that
shares most buckets with others, which is likely what the others were copied from. New leaders
follow as long as they find links, so a bucket of n copies costs a few times n comparisons, not
n squared. Small buckets are compared in full.

Texts that no leader settles, such as pages made from one template, are joined on their rarest
shingles. Two similar texts must share one of those, and its place among the shingles of both
bounds what they can have in common, so no such pair is missed. Pages of one template that are
0.65 similar or more mostly pass this bound: a large group of them can cost up to the square of
its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.texts import distinct_texts, text_key
from ledgerflow.session import materialized

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: 20 bands of 5 registers find a pair of similarity 0.8 with a chance of 99.96 percent.
BANDS, BAND_REGISTERS = 20, 5
#: Buckets of up to so many texts are compared in full; larger ones as long as leaders find links.
SMALL_BUCKET = 4
#: Counters that tell frequent shingles from rare ones; shingles share them by hash.
COUNTERS = 1 << 20
CACHE_WORDS = 200_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hash by word, kept for words that come again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def bag_of(text: str, hashes: WordHashes, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text, sorted, and how often each occurs.

    A text with fewer words than a shingle has one shingle; a text without words has none.
    """
    words = hashes.of(text.encode().split())
    if not len(words):
        return words, np.empty(0, np.int64)
    size = min(size, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = mix(shingles * _STEP + words[i : len(words) - size + 1 + i])
    return np.unique(shingles, return_counts=True)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """Earliest time in each register for each bag (infinite for an empty bag)."""
    out = np.full((len(bags), registers), np.inf)
    todo, reach = np.array([i for i, (keys, _) in enumerate(bags) if len(keys)], np.int64), 3.0
    while len(todo):
        keys = np.concatenate([bags[i][0] for i in todo])
        weight = np.concatenate([bags[i][1] for i in todo]).astype(float)
        owner = np.repeat(todo, [len(bags[i][0]) for i in todo])
        limit = np.zeros(len(bags))  # by then every register is filled, most likely
        limit[todo] = [registers * (np.log(registers) + reach) / bags[i][1].sum() for i in todo]
        out[todo] = np.inf
        low = 0.0
        while len(keys):  # strips of weight: 0 to 1, 1 to 2, 2 to 4, 4 to 8, ...
            width = max(low, 1.0)
            seed, top, of = mix(keys ^ np.uint64(low)), weight, owner
            time, state = np.zeros(len(seed)), seed
            while len(state):
                state = state + _STEP
                draw = mix(state)
                time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / width
                early = time < limit[of]
                state, time, top, of, draw = state[early], time[early], top[early], of[early], mix(draw[early])
                height = low + width * (draw >> np.uint64(32)).astype(float) / 2.0**32
                hit = height < top
                np.minimum.at(out, (of[hit], ((draw[hit] & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)), time[hit])
            low += width
            more = weight > low
            keys, weight, owner = keys[more], weight[more], owner[more]
        todo, reach = todo[np.isinf(out[todo]).any(axis=1)], 4 * reach
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of each signature (row)."""
    parts = signature.view(np.uint64).reshape(len(signature), bands, -1)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        key = mix(key * _STEP + parts[:, :, i])
    return key.view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][in_a], b[1][in_b]).sum()
    return float(shared / max(1, a[1].sum() + b[1].sum() - shared))


def _bands(texts: DataFrame) -> DataFrame:
    """Band keys of every distinct text with words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                bags = [bag_of(text, hashes) for text in part.column(1).to_pylist()]
                keys = band_keys(signatures(bags, BANDS * BAND_REGISTERS), BANDS)
                full = np.repeat([len(k) > 0 for k, _ in bags], BANDS)
                rows = np.repeat(np.arange(len(bags)), BANDS)[full]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), pa.array(keys.reshape(-1)[full])], ["text_key", "band"])

    return texts.select("text_key", "text").mapInArrow(sign, "text_key binary, band long")


def _similar(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Those of the pairs (a, b) whose texts are similar enough."""
    first = texts.select(F.col("text_key").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("text_key").alias("b"), F.col("text").alias("text_b"))
    both = first.join(pairs.hint("shuffle_hash"), "a").join(second, "b").select("a", "b", "text_a", "text_b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, bag = WordHashes(), None, None
        for batch in batches:
            keep = []
            for a, key, b in zip(batch.column(2), batch.column(1), batch.column(3), strict=True):
                if key != last:  # pairs with one leader come one after the other
                    last, bag = key, bag_of(b.as_py(), hashes)
                words, size = len(a.as_py().split()), bag[1].sum() + SHINGLE_WORDS - 1
                close = min(words, size) >= min_similarity * (max(words, size) - SHINGLE_WORDS)  # else the bags differ too much in size
                keep.append(close and similarity(bag_of(a.as_py(), hashes), bag) >= min_similarity)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(verify, "a binary, b binary")


def elements(bag: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A number for each shingle of a bag; the second of two equal ones has another number than the first."""
    keys, counts = bag
    earlier = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(keys, counts) + earlier.astype(np.uint64) * _STEP)


def _rarest(texts: DataFrame, min_similarity: float) -> DataFrame:
    """The rarest shingles of every text, one of which any similar text must have as well.

    Returns text_key, shingle, at (rarer shingles in the text) and size (all its shingles).
    Shingles that only one text has are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, n = WordHashes(), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                np.add.at(n, (elements(bag_of(text, hashes)) % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], ["counter", "n"])

    counted = texts.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).filter("n > 1").toArrow()
    frequency = np.ones(COUNTERS, np.int64)
    frequency[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(frequency)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows, found = [], [np.empty((3, 0), np.int64)]
                for row, text in enumerate(part.column(1).to_pylist()):
                    own = elements(bag_of(text, hashes))
                    often = shared.value[(own % np.uint64(COUNTERS)).astype(np.int64)]
                    line = np.lexsort((own, often))[: int((1 - min_similarity) * len(own) + 1e-6) + 1]
                    at = np.flatnonzero(often[line] > 1)
                    rows.append(np.full(len(at), row))
                    found.append(np.stack([own[line[at]].view(np.int64), at, np.full(len(at), len(own))]))
                columns = [pa.array(column) for column in np.concatenate(found, axis=1)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(np.concatenate(rows))), *columns], ["text_key", "shingle", "at", "size"])

    return texts.select("text_key", "text").mapInArrow(select, "text_key binary, shingle long, at long, size long")


def _settled(classes: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """The classes with all links between the given texts.

    For each shingle, the text with the fewest rarer ones is compared first: it joins most copies
    to one class. Then all pairs that are still apart follow.
    """
    rare = materialized(_rarest(texts, min_similarity), "rare-shingles")
    # at the first shingle that two texts share, all others they share are still to come
    left = F.least(F.col("size") - F.col("at"), F.col("other.size") - F.col("other.at"))
    apart = (F.col("class") != F.col("other.class")) & (left >= min_similarity / (1 + min_similarity) * (F.col("size") + F.col("other.size")) - 1e-6)
    for first in (True, False):
        own = rare.join(classes.withColumnsRenamed({"a": "text_key", "b": "class"}), "text_key", "left").withColumn("class", F.coalesce("class", "text_key"))
        mixed = own.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.min(F.struct("at", "size", "text_key", "class")).alias("other"))
        # stored first, so that the join can split a shingle that very many texts have
        mixed = materialized(mixed.filter("low <> high").select("shingle", "other"), "mixed-shingles")
        own = materialized(own.join(mixed.select("shingle"), "shingle"), "rare-shingles")
        others = mixed if first else own.select("shingle", F.struct("at", "size", "text_key", "class").alias("other"))
        pairs = own.join(others, (own["shingle"] == others["shingle"]) & apart & (F.lit(first) | (F.col("text_key") > F.col("other.text_key"))))
        pairs = pairs.select(F.greatest("text_key", "other.text_key").alias("a"), F.least("text_key", "other.text_key").alias("b")).distinct()
        links = materialized(_similar(pairs, texts, min_similarity), "links")
        if not links.isEmpty():
            classes = connected_components(classes.unionByName(links))
    return classes


def text_classes(texts: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Links from distinct texts to the text that stands for their class (columns a and b)."""
    bands = materialized(_bands(texts), "bands")
    crowded = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = materialized(bands.join(crowded, "band"), "members")
    # the text that shares most buckets with others is the likeliest source of a bucket's copies
    central = shared.groupBy("text_key").agg(F.sum("n").alias("company"))
    members = materialized(shared.join(central, "text_key").select("band", "text_key", "company", F.col("text_key").alias("class")), "members")
    classes = texts.select(F.col("text_key").alias("a"), F.col("text_key").alias("b")).limit(0)
    unsettled = []
    while not members.isEmpty():
        # the leader of each bucket is compared with all members of other classes
        leaders = members.groupBy("band").agg(F.max(F.struct("company", "text_key", "class")).alias("leader"))
        led = materialized(members.join(materialized(leaders, "leaders"), "band").filter("text_key <> leader.text_key"), "led")
        pairs = led.filter("class <> leader.class")
        pairs = pairs.select(F.greatest("text_key", "leader.text_key").alias("a"), F.least("text_key", "leader.text_key").alias("b")).distinct()
        links = materialized(_similar(pairs, texts, min_similarity), "links")
        if not links.isEmpty():
            classes = connected_components(classes.unionByName(links))
        now = classes.withColumnsRenamed({"a": "text_key", "b": "new"})
        of_leader = classes.withColumnsRenamed({"a": "leader_key", "b": "leader_new"})
        led = led.withColumn("leader_key", F.col("leader.text_key")).join(now, "text_key", "left").join(of_leader, "leader_key", "left")
        led = led.withColumns({"new": F.coalesce("new", "text_key"), "leader_new": F.coalesce("leader_new", "leader_key")})
        rest = materialized(led.withColumn("joined", (F.col("class") != F.col("leader.class")) & (F.col("new") == F.col("leader_new"))), "members")
        # leaders are done, and so are buckets in one class; large ones whose leader found nothing new are left for later
        open_ = rest.groupBy("band").agg(F.min("new").alias("low"), F.max("new").alias("high"), F.count(F.lit(1)).alias("n"), F.max("joined").alias("joined"))
        open_ = open_.filter("low <> high").select("band", (F.col("joined") | (F.col("n") < SMALL_BUCKET)).alias("go_on"))
        rest = materialized(rest.join(open_, "band").select("band", "text_key", "company", F.col("new").alias("class"), "go_on"), "members")
        unsettled.append(rest.filter("NOT go_on").select("text_key"))
        members = rest.filter("go_on").drop("go_on")
    left = materialized(reduce(DataFrame.unionByName, unsettled).distinct(), "unsettled") if unsettled else None
    if left is None or left.isEmpty():
        return classes
    return _settled(classes, materialized(texts.select("text_key", "text").join(left.hint("shuffle_hash"), "text_key"), "unsettled-texts"), min_similarity)


def _keepers(documents: DataFrame, min_similarity: float) -> DataFrame:
    """Each distinct text with its own smallest doc_id and that of its class."""
    texts = distinct_texts(documents)
    of = text_classes(texts, min_similarity).withColumnsRenamed({"a": "text_key", "b": "class"})
    ids = texts.select("text_key", "first_doc").join(of, "text_key", "left").withColumn("class", F.coalesce("class", "text_key"))
    ids = materialized(ids, "classes")
    return ids.join(ids.groupBy("class").agg(F.min("first_doc").alias("class_id")), "class").select("text_key", "first_doc", "class_id")


def duplicate_classes(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Class of every document, one row per input row: doc_id, class_id and duplicate.

    ``class_id`` is the smallest doc_id of the class; a document like no other is a class of its
    own. Documents are in one class if a chain of texts with a similarity of at least
    ``min_similarity`` joins them. Texts without words are equal only to exact copies. Null ids
    count as larger than all others; a class with nothing else has a null class_id.
    """
    rows = documents.select("doc_id", text_key().alias("text_key")).join(_keepers(documents, min_similarity), "text_key")
    class_id = F.when(F.col("class_id") < (1 << 63) - 1, F.col("class_id"))
    return rows.select("doc_id", class_id.alias("class_id")).withColumn("duplicate", ~F.col("doc_id").eqNullSafe(F.col("class_id")))


def drop_near_duplicates(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One document of each class, with all its columns: the one with the smallest doc_id."""
    keepers = _keepers(documents, min_similarity).filter("first_doc = class_id").select(F.col("text_key").alias("key"), "first_doc")
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), text_key().alias("key"))
    own = F.coalesce(F.col("row.doc_id").cast("long"), F.lit((1 << 63) - 1))
    return rows.join(keepers, "key").filter(own == F.col("first_doc")).dropDuplicates(["key"]).select("row.*")
