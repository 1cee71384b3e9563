"""Downloaded ZIP archives: status of each archive and the lines of its main CSV member.

Archives don't split, so the unit of parallelism is one archive per task. Archive
rows are spread over tasks by key before the Python step, and members are streamed
out in bounded batches, so a large archive never has to fit in memory as text. Bad
archives become status rows instead of failing the job.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import BOOL, INT, LEDGER_FIELDS, LONG, STRING, TIMESTAMP, struct
from ledgerflow.sources.delimited import field_count, file_headers, parse_fields, with_columns
from ledgerflow.session import materialized

STATUS_SCHEMA = struct(url=STRING, fetched_at=TIMESTAMP, readable=BOOL, csv_members=INT, member=STRING, member_bytes=LONG)
LINES_SCHEMA = struct(url=STRING, fetched_at=TIMESTAMP, member=STRING, status=STRING, line_no=LONG, line=STRING)

# The functions below run on executors inside mapInPandas. Pickling this module by
# value ships them with the task, so executors need no installed copy of the package.
try:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

BATCH_LINES = 50_000
READ_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, NotImplementedError, RuntimeError)


def pick_member(content: bytes | None) -> tuple[bool, int, str | None, int | None]:
    """(readable, csv_members, member, member_bytes) for one archive's bytes.

    The member is the '.csv' (any case) with the largest uncompressed size; the first
    in archive order wins ties. Other members are never chosen, however large.
    """
    try:
        count, best = largest_csv(zipfile.ZipFile(io.BytesIO(content or b"")).infolist())
    except READ_ERRORS:
        return False, 0, None, None
    return True, count, (best.filename if best else None), (best.file_size if best else None)


def largest_csv(infos: list[zipfile.ZipInfo]) -> tuple[int, zipfile.ZipInfo | None]:
    """Number of CSV members, and the largest; the first of equal ones."""
    found = [i for i in infos if i.filename.lower().endswith(".csv") and not i.is_dir()]
    return len(found), max(found, key=lambda i: i.file_size, default=None)


def _first_fetches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop repeated (url, fetched_at) rows within a task: copies of one fetch.

    The rows are spread by that key first, so every copy of a fetch lands in the same
    task and a per-task set of seen keys removes copies globally, without sorting rows
    that carry whole archives.
    """
    seen: set = set()
    for pdf in batches:
        keys = list(zip(pdf["url"], pdf["fetched_at"]))
        keep = []
        for key in keys:
            keep.append(key not in seen)
            seen.add(key)
        if any(keep):
            yield pdf[keep]


def _status_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in _first_fetches(batches):
        picked = [pick_member(c) for c in pdf["content"]]
        yield pd.DataFrame(
            {
                "url": pdf["url"].to_numpy(),
                "fetched_at": pdf["fetched_at"].to_numpy(),
                "readable": [p[0] for p in picked],
                "csv_members": pd.array([p[1] for p in picked], dtype="int32"),
                "member": [p[2] for p in picked],
                "member_bytes": pd.array([p[3] for p in picked], dtype="Int64"),
            }
        )


def _spread(archives: DataFrame) -> DataFrame:
    """Spread archives over tasks by key, so archives unzip in parallel.

    No fixed partition count: adaptive execution packs small archives together and
    leaves a large archive a task of its own.
    """
    return archives.repartition("url", "fetched_at")


def unique_fetches(archives: DataFrame) -> DataFrame:
    """Archive rows spread over tasks by (url, fetched_at), copies of a fetch together.

    Rows equal in both keys are copies of the same fetch; the Python steps drop them
    inside each task (see _first_fetches), so the archive bytes cross the network once
    and are never sorted.
    """
    return _spread(archives)


def latest_fetches(archives: DataFrame) -> DataFrame:
    """The latest fetch of each url, spread over tasks (copies dropped in the Python step).

    The newest fetch time per url is found from the key columns alone; the archive
    rows are then filtered by a semi join that hashes that small table, so rows that carry
    whole archives are never sorted.
    """
    newest = archives.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    return unique_fetches(archives.join(newest.hint("shuffle_hash"), ["url", "fetched_at"], "left_semi"))


def archive_status(archives: DataFrame) -> DataFrame:
    """Per fetch: readable, number of CSV members, the chosen member and its size."""
    fetches = unique_fetches(archives.select("url", "fetched_at", "content"))
    return fetches.mapInPandas(_status_batches, STATUS_SCHEMA)


def _member_lines(url, fetched_at, content: bytes) -> Iterator[tuple]:
    """A row with the archive's status, then one per line of its chosen member."""
    readable, _, member, _ = pick_member(content)
    if not readable or member is None:
        yield url, fetched_at, None, "no_csv" if readable else "unreadable", None, None
        return
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            # The chosen entry itself: another one may have the same name. It is read through
            # once, which checks its size and checksum, so a corrupt member yields no lines.
            info = largest_csv(z.infolist())[1]
            with z.open(info) as check:
                size = sum(map(len, iter(lambda: check.read(1 << 20), b"")))
            if size != info.file_size:
                raise zipfile.BadZipFile(f"{member} has {size} bytes instead of {info.file_size}")
            yield url, fetched_at, member, "loaded", None, None
            with z.open(info) as raw:
                text = io.TextIOWrapper(raw, encoding="latin-1", newline=None)
                for i, line in enumerate(text, start=1):
                    yield url, fetched_at, member, None, i, line.rstrip("\n")
    except READ_ERRORS:
        yield url, fetched_at, member, "failed", None, None


def _line_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = LINES_SCHEMA.fieldNames()
    for pdf in _first_fetches(batches):
        for url, fetched_at, content in zip(pdf["url"], pdf["fetched_at"], pdf["content"]):
            buf = []
            for row in _member_lines(url, fetched_at, content):
                buf.append(row)
                if len(buf) >= BATCH_LINES:
                    yield pd.DataFrame(buf, columns=cols).astype({"line_no": "Int64"})
                    buf = []
            if buf:
                yield pd.DataFrame(buf, columns=cols).astype({"line_no": "Int64"})


def member_lines(fetches: DataFrame) -> DataFrame:
    """Text lines of each archive's chosen CSV member (Latin-1), numbered from 1 (the header).

    Each archive has one more row, without a line number: its status ('loaded', 'failed',
    'no_csv' or 'unreadable'). So status and lines come from one pass over the bytes.

    ``fetches`` should be spread by key (see :func:`latest_fetches`) so archives unzip in
    parallel, one archive per task where sizes call for it.
    """
    return fetches.select("url", "fetched_at", "content").mapInPandas(_line_batches, LINES_SCHEMA)


def parse_member_lines(lines: DataFrame, file_col: str = "url") -> DataFrame:
    """Parse extracted member lines by header into the six ledger fields (null where absent).

    ``lines`` should be materialized (checkpointed or written) first: the headers are
    read from it, then all lines in one scan. Status rows give no rows.
    """
    parsed = parse_fields(lines, lambda names: {f: f.upper() for f in LEDGER_FIELDS if f.upper() in names}, file_col=file_col)
    return with_columns(parsed, LEDGER_FIELDS).select(file_col, "line_no", *LEDGER_FIELDS)


def ingest_ledger_archives(archives: DataFrame) -> DataFrame:
    """Raw ledger rows from the chosen CSV member of each url's latest fetch."""
    return ingest_with_report(archives)[0]


def ingest_with_report(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`ingest_ledger_archives`, and what came of each archive.

    The extracted lines are written once as a Parquet table in the shared folder, so
    the archives are unzipped once and lineage stops there; unreadable archives and
    archives without a CSV contribute no rows.
    """
    lines = materialized(member_lines(latest_fetches(archives)), "archive_lines")
    return parse_member_lines(lines), load_report(lines)


def ingest_with_members(archives: DataFrame) -> DataFrame:
    """The rows of :func:`ingest_ledger_archives`, also carrying the chosen member's name."""
    lines = materialized(member_lines(latest_fetches(archives)), "archive_lines")
    members = lines.filter(F.col("status") == "loaded").select("url", "member")
    return parse_member_lines(lines).join(members, "url")


def load_report(lines: DataFrame) -> DataFrame:
    """What came of every archive: its status, and how many data lines were kept or dropped.

    ``lines`` comes from :func:`member_lines`. A line with more fields than the header is dropped.
    """
    keyed = lines.withColumn("fetch", F.struct("url", "fetched_at"))
    headers = file_headers(keyed, "fetch").select("fetch", field_count("header").alias("header_fields"))
    data = keyed.filter("line_no > 1").select("fetch", field_count("line").alias("fields")).join(headers, "fetch")
    counts = data.groupBy("fetch").agg(
        F.count_if(F.col("fields") <= F.col("header_fields")).alias("kept_lines"),
        F.count_if(F.col("fields") > F.col("header_fields")).alias("dropped_lines"),
    )
    zero = F.lit(0).cast("long")
    return keyed.filter("line_no IS NULL").join(counts, "fetch", "left").select(
        "url",
        "fetched_at",
        "member",
        "status",
        F.coalesce("kept_lines", zero).alias("kept_lines"),
        F.coalesce("dropped_lines", zero).alias("dropped_lines"),
    )
