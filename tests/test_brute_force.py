"""Download-side jobs on the sf0.01 tables against independent Python implementations
(html.parser for links, zipfile and csv for archives)."""

from __future__ import annotations

import csv
import io
import zipfile
from collections import Counter
from html.parser import HTMLParser

import pytest

from ledgerflow.plans import downloads
from ledgerflow.schemas import LEDGER_FIELDS
from ledgerflow.sources.delimited import split_header
from ledgerflow.sources.tables import read_table
from ledgerflow.functions.text import NULL_TOKENS


class Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.hrefs.append(dict(attrs).get("href"))


def python_links(pages, suffix):
    out = []
    for url, status, html in pages:
        if status != 200:
            continue
        parser = Anchors()
        parser.feed(html)
        pos = 0
        for href in parser.hrefs:
            if href and href.lower().endswith(suffix.lower()):
                pos += 1
                out.append((url, pos, href if href.startswith("http") else url + href))
    return out


@pytest.mark.parametrize("suffix", [".zip", ".csv", "/", ""])
def test_links_match_an_html_parser(spark, sf001, suffix):
    pages = [(r["url"], r["status"], r["html"]) for r in read_table(spark, sf001, "listing_pages").collect()]
    got = Counter(tuple(r) for r in downloads.extract_links(spark, sf001, suffix).collect())
    assert got == Counter(python_links(pages, suffix))


def python_ingest(archive_rows):
    latest = {}
    for url, fetched_at, content in archive_rows:
        if url not in latest or fetched_at > latest[url][0]:
            latest[url] = (fetched_at, content)
    rows = []
    for url, (_, content) in latest.items():
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
            infos = z.infolist()
        except zipfile.BadZipFile:
            continue
        best = None
        for info in infos:
            if info.filename.lower().endswith(".csv") and (best is None or info.file_size > best.file_size):
                best = info
        if best is None:
            continue
        try:
            text = z.read(best.filename).decode("latin-1")
        except Exception:
            continue
        lines = text.splitlines()
        header = split_header(lines[0])
        for no, line in enumerate(lines[1:], start=2):
            fields = next(csv.reader([line], delimiter=";", quotechar='"', doublequote=True), [])
            if len(fields) > len(header):
                continue
            fields = fields + [None] * (len(header) - len(fields))
            values = dict(zip(header, fields))
            clean = [None if (values.get(f.upper()) in (None, "") or values.get(f.upper()) in NULL_TOKENS) else values.get(f.upper()) for f in LEDGER_FIELDS]
            rows.append((url, no, *clean))
    return rows


def test_ingest_matches_zipfile_and_csv(spark, sf001):
    arch = [(r["url"], r["fetched_at"], bytes(r["content"])) for r in read_table(spark, sf001, "ledger_archives").collect()]
    got = Counter(tuple(r) for r in downloads.ingest_ledger_archives(spark, sf001).collect())
    assert got == Counter(python_ingest(arch))


def python_files(lines_rows, folder):
    files: dict = {}
    for path, no, line in lines_rows:
        if folder in path:
            files.setdefault(path, {})[no] = line
    parsed = {}
    for path, lines in files.items():
        if 1 not in lines:
            continue
        header = split_header(lines[1])
        rows = []
        for no in sorted(n for n in lines if n > 1):
            fields = next(csv.reader([lines[no]], delimiter=";", quotechar='"', doublequote=True), [""])
            rows.append((no, fields))
        parsed[path] = (header, rows)
    return parsed


def clean(v):
    return None if v is None or v == "" or v in NULL_TOKENS else v


def test_ledger_files_match_csv_module(spark, sf001):
    from decimal import Decimal, InvalidOperation
    import re

    rows = [(r["path"], r["line_no"], r["line"]) for r in read_table(spark, sf001, "source_lines").collect()]
    parsed = python_files(rows, "/demonstracoes_contabeis/")
    status = {r["path"]: (r["status"], list(r["missing"]), r["data_lines"], r["kept_lines"]) for r in downloads.ledger_file_status(spark, sf001).collect()}
    expected_status = {}
    expected_rows = []
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

    def amount(v):
        if v is None:
            return Decimal("0.00")
        n = v.strip(ws).replace(".", "").replace(",", ".")
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", n):
            return Decimal("0.00")
        try:
            d = Decimal(n).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        except InvalidOperation:
            return Decimal("0.00")
        return d if abs(d) < Decimal("1e13") else Decimal("0.00")

    for path, (header, data) in parsed.items():
        missing = [c for c in ("REG_ANS", "VL_SALDO_FINAL") if c not in header]
        state = "skipped" if "VL_SALDO_FINAL" in missing else ("failed" if "REG_ANS" in missing else "accepted")
        kept = [(no, f) for no, f in data if len(f) <= len(header)]
        expected_status[path] = (state, missing, len(data), len(kept) if state == "accepted" else 0)
        if state != "accepted":
            continue
        for no, f in kept:
            values = dict(zip(header, [clean(x) for x in f]))
            key = values.get("REG_ANS")
            expected_rows.append((path, no, key.strip(ws) if key is not None else None, values.get("CD_CONTA_CONTABIL"),
                                  values.get("DESCRICAO"), amount(values.get("VL_SALDO_FINAL"))))
    assert status == expected_status
    got = Counter((r["path"], r["line_no"], r["entity_id"], r["account"], r["description"], r["amount"]) for r in downloads.load_ledger_files(spark, sf001).collect())
    assert got == Counter(expected_rows)


def test_registry_file_matches_csv_module(spark, sf001):
    rows = [(r["path"], r["line_no"], r["line"]) for r in read_table(spark, sf001, "source_lines").collect()]
    parsed = python_files(rows, "/operadoras_ativas/")
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    latest = {}
    for path, (header, data) in parsed.items():
        bound = {t: next(n for n in header if t in n) for t in ("REGISTRO", "CNPJ", "RAZAO", "UF", "MODALIDADE")}
        for no, f in data:
            if len(f) > len(header):
                continue
            values = dict(zip(header, [clean(x) for x in f]))
            key = values.get(bound["REGISTRO"])
            key = key.strip(ws) if key is not None else None
            if not key:
                continue
            if key not in latest or (no, path) > latest[key][0]:
                latest[key] = ((no, path), tuple(values.get(bound[t]) for t in ("CNPJ", "RAZAO", "MODALIDADE", "UF")))
    got = {r["entity_id"]: (r["tax_id"], r["name"], r["segment"], r["state"]) for r in downloads.load_registry_file(spark, sf001).collect()}
    assert got == {k: v[1] for k, v in latest.items()}


def test_archive_status_matches_zipfile(spark, sf001):
    expected = {}
    for r in read_table(spark, sf001, "ledger_archives").collect():
        try:
            infos = zipfile.ZipFile(io.BytesIO(bytes(r["content"]))).infolist()
        except zipfile.BadZipFile:
            expected[(r["url"], r["fetched_at"])] = (False, 0, None, None)
            continue
        csvs = [i for i in infos if i.filename.lower().endswith(".csv")]
        best = None
        for i in csvs:
            if best is None or i.file_size > best.file_size:
                best = i
        expected[(r["url"], r["fetched_at"])] = (True, len(csvs), best.filename if best else None, best.file_size if best else None)
    got = {(r["url"], r["fetched_at"]): (r["readable"], r["csv_members"], r["member"], r["member_bytes"]) for r in downloads.archive_status(spark, sf001).collect()}
    assert got == expected


def test_registry_link_matches_an_html_parser(spark, sf001):
    pages = [(r["url"], r["status"], r["html"]) for r in read_table(spark, sf001, "listing_pages").collect()]
    by_page: dict = {}
    for url, _, link in python_links(pages, ".csv"):
        by_page.setdefault(url, []).append(link)
    expected = {
        url: next((l for l in links if "relatorio" in l.lower() or "cadop" in l.lower()), links[0])
        for url, links in by_page.items()
    }
    got = {r["page_url"]: r["link"] for r in downloads.locate_registry_file(spark, sf001).collect()}
    assert got == expected


def test_latest_archives_consolidation_matches_recomputation(spark, sf001):
    from ledgerflow.operators import ledger
    from ledgerflow.schemas import LEDGER_ROWS
    from ledgerflow.sources import ledger_files

    kept = [r["link"] for r in downloads.discover_ledger_archives(spark, sf001).collect()]
    arch = [(r["url"], r["fetched_at"], bytes(r["content"])) for r in read_table(spark, sf001, "ledger_archives").collect()]
    members = {}
    for url, fetched_at, content in arch:
        if url in kept and (url not in members or fetched_at > members[url][0]):
            z = zipfile.ZipFile(io.BytesIO(content))
            best = max((i for i in z.infolist() if i.filename.lower().endswith(".csv")), key=lambda i: (i.file_size, -z.infolist().index(i)))
            members[url] = (fetched_at, best.filename)
    rows = [(members[r[0]][1], r[1], *r[2:]) for r in python_ingest([a for a in arch if a[0] in kept])]
    ledger_rows = spark.createDataFrame(rows, LEDGER_ROWS)
    entities = ledger_files.load_registry_file(read_table(spark, sf001, "source_lines"))
    want = ledger.consolidate(ledger.enrich_ledger_rows(ledger.typed_ledger_rows(ledger_rows), entities)).select(*ledger.CONSOLIDATED_COLUMNS)
    got = downloads.consolidate_latest_archives(spark, sf001)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
