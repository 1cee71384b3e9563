"""Token counts of texts without encoding every piece of every text.

Two tiers of lookup spare the encoder. The first is a compact table of the frequent pieces
and their token counts, found on a sample of documents and broadcast. The second is a cache
in each worker, filled with the counts of the pieces that the table misses. Neither changes a
count: both hold what the encoder returns. Pieces of the documents are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.pieces import split_pieces, text_blocks

#: Expected documents in the sample on which frequent pieces are found.
SAMPLE_DOCUMENTS = 2_000
#: Entries of the broadcast table (a few MB), and of each worker's cache before it starts afresh.
TABLE_PIECES = 50_000
CACHE_PIECES = 300_000


class PieceCounts(dict):
    """Token count by piece; a missing piece is looked up in the table, then encoded."""

    def __init__(self, tokenizer: Tokenizer, table: dict[str, int], limit: int = CACHE_PIECES):
        super().__init__(table)
        self.tokenizer, self.table, self.limit = tokenizer, table, limit + len(table)

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.limit:
            self.clear()
            self.update(self.table)
        count = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) < 64:
            self[piece] = count
        return count

    def count(self, text: str, specials: tuple[str, ...]) -> int:
        """Tokens of the text; each special string in it is one token."""
        parts, found = [text], 0
        for special in specials:
            parts = [p for part in parts for p in part.split(special)]
        found = sum(text.count(special) for special in specials) if len(parts) > 1 else 0
        return found + sum(sum(map(self.__getitem__, split_pieces(b))) for part in parts for b in text_blocks(part))


def _open(name: str) -> tuple[Tokenizer, tuple[str, ...]]:
    """The tokenizer of a file sent to the executors, and the special strings it recognises."""
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())


#: This worker's counts by tokenizer; later tasks find the cache filled.
_WORKER: dict[str, tuple[PieceCounts, tuple[str, ...]]] = {}


def frequent_pieces(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS, keep: int = TABLE_PIECES) -> list[str]:
    """The most frequent pieces in a random sample of about ``sample`` documents."""
    texts = documents.select("text").filter("text IS NOT NULL")
    share = min(1.0, sample / max(1, documents.count()))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                for block in text_blocks(text):
                    seen.update(p for p in split_pieces(block) if len(p) < 64)
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["piece", "n"])

    counted = texts.sample(share, seed=1).mapInArrow(pieces, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [row.piece for row in counted.orderBy(F.desc("n"), "piece").limit(keep).collect()]


def token_counts(documents: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens, one row per input row.

    ``tokenizer_path`` is a byte-level BPE in the JSON format of the tokenizers library. No
    tokens are added for begin or end; special strings within a text count as one token.
    Returns doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens). A null
    text counts as empty.
    """
    spark = documents.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rsplit("/", 1)[-1]
    encoder, _ = _open(name)
    table = {p: len(encoder.encode(p, add_special_tokens=False).ids) for p in frequent_pieces(documents)}
    shared = spark.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _WORKER:
            tokenizer, specials = _open(name)
            _WORKER[name] = PieceCounts(tokenizer, shared.value), specials
        counts, specials = _WORKER[name]
        for batch in batches:
            tokens = [counts.count(text or "", specials) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
