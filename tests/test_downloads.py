"""Listing pages, archives and raw files: link extraction, member choice, discovery, ingest."""

from __future__ import annotations

import datetime as dt
import io
import warnings
import zipfile
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import downloads, steps
from ledgerflow.sources import archives, ledger_files, listings
from tests.helpers import source_lines

TS = dt.datetime(2025, 1, 1)


def pages(spark, rows):
    return spark.createDataFrame([(u, TS, s, h) for u, s, h in rows], "url string, fetched_at timestamp, status int, html string")


def test_extract_links_vector(spark):
    # Made-up listing page for the test.
    html = (
        '<a href="a.ZIP">a</a><a href=\'http://o/b.zip\'>b</a><a href=/c.zip>c</a>'
        '<a href="d.zip?x=1">d</a><a name="x">no href</a><a href="">empty</a>'
        '<!-- <a href="hidden.zip">h</a> --><script>var s = \'<a href="s.zip">s</a>\';</script>'
        '<A HREF="e.zip">upper</A><a href="f&amp;g.zip">amp</a><area href="z.zip">'
        '<a href="h&#47;i&#x2F;j.zip">refs</a><a href="k&#233;.ZIP">latin</a>'
        '<a href="m&#8364;&#x1F600;.zip">wide</a><a href="n&#xD800;.zip">surrogate</a>'
        '<a href="o&amp p.zip">open</a><a href="q&eacute r.zip">open</a><a href="s?a=1&copy=2.zip">query</a><a href="t&#47u&b.zip">open</a>'
        '<style>a:after { content: \'<a href="style.zip">\' }</style><title><a href="title.zip"></title>'
    )
    df = listings.extract_links(pages(spark, [("http://h/d/", 200, html), ("http://h/x/", 404, html)]), ".zip")
    got = [(r["position"], r["link"]) for r in df.orderBy("position").collect()]
    assert got == [(1, "http://h/d/a.ZIP"), (2, "http://o/b.zip"), (3, "http://h/d//c.zip"), (4, "http://h/d/e.zip"), (5, "http://h/d/f&g.zip"),
                   (6, "http://h/d/h/i/j.zip"), (7, "http://h/d/k\u00e9.ZIP"),
                   (8, "http://h/d/m\u20ac\U0001F600.zip"), (9, "http://h/d/n&#xD800;.zip"),
                   (10, "http://h/d/o& p.zip"), (11, "http://h/d/q\u00e9 r.zip"), (12, "http://h/d/s?a=1&copy=2.zip"), (13, "http://h/d/t/u&b.zip")]


def test_registry_link_and_years(spark):
    html = '<a href="a.csv">x</a><a href="Relatorio.csv">r</a><a href="cadop.csv">c</a>'
    other = '<a href="a.csv">x</a><a href="b.csv">y</a>'
    picks = listings.locate_registry_file(pages(spark, [("http://h/1/", 200, html), ("http://h/2/", 200, other)]))
    assert {r["page_url"]: r["link"] for r in picks.collect()} == {"http://h/1/": "http://h/1/Relatorio.csv", "http://h/2/": "http://h/2/a.csv"}
    root = "".join(f'<a href="{h}">{h}</a>' for h in ["2021/", "2022/", "2023/", "2024/", "../", "docs/"])
    years = listings.year_folders(pages(spark, [("http://h/demonstracoes_contabeis/", 200, root)]))
    assert [r["year"] for r in years.orderBy("year_rank").collect()] == ["2024", "2023", "2022"]


def zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_member_choice():
    assert archives.pick_member(zip_bytes({"s.csv": b"ab", "B.CSV": b"abcdef", "r.txt": b"x" * 99})) == (True, 2, "B.CSV", 6)
    assert archives.pick_member(zip_bytes({"one.csv": b"abc", "two.csv": b"xyz"}))[2] == "one.csv"
    assert archives.pick_member(zip_bytes({"notes.txt": b"x"})) == (True, 0, None, None)
    assert archives.pick_member(zip_bytes({"a.csv": b"abc"})[:20]) == (False, 0, None, None)


def test_discovery_skips_unusable(spark):
    root = "http://h/demonstracoes_contabeis/"
    y24 = '<a href="2T2024.zip">x</a><a href="1T2024.zip">x</a>'
    y23 = '<a href="4T2023.zip">x</a><a href="3T2023.zip">x</a><a href="2T2023.zip">x</a>'
    listing = pages(spark, [
        (root, 200, '<a href="2023/">a</a><a href="2024/">b</a>'),
        (root + "2024/", 200, y24),
        (root + "2023/", 200, y23),
    ])
    good = zip_bytes({"q.csv": b"DATA;REG_ANS;VL_SALDO_FINAL\n"})
    rows = [(root + "2024/2T2024.zip", TS, b"not a zip")] + [
        (root + p, TS, good) for p in ("2024/1T2024.zip", "2023/4T2023.zip", "2023/3T2023.zip", "2023/2T2023.zip")
    ]
    arch = spark.createDataFrame(rows, "url string, fetched_at timestamp, content binary")
    kept, tried = listings.discover_ledger_archives(listings.candidate_archives(listing), archives.archive_status(arch))
    assert [r["link"].rsplit("/", 1)[1] for r in kept.orderBy("rank").collect()] == ["1T2024.zip", "4T2023.zip", "3T2023.zip"]
    assert tried.filter(~F.col("readable")).count() == 1


def test_ingest_parses_latest_fetch(spark):
    # Made-up ledger member in Latin-1 with a quoted ';', a long line, a short line and NA.
    old = zip_bytes({"1T2024.csv": "DATA;REG_ANS;VL_SALDO_FINAL\n2024-01-01;1;9,00\n".encode("latin-1")})
    text = 'DATA;REG_ANS;DESCRICAO;VL_SALDO_FINAL\r\n"2024-01-01";"000001";"A;B ""SAÚDE""";"1.000,00"\r\n2024-01-01;2;x;5,00;extra\r\n2024-01-01;3\r\n2024-01-01;NA;y;NA\r\n'
    new = zip_bytes({"1T2024.csv": text.encode("latin-1"), "big.txt": b"x" * 5000})
    arch = spark.createDataFrame(
        [("u", TS, old), ("u", TS + dt.timedelta(days=1), new), ("bad", TS, b"junk")],
        "url string, fetched_at timestamp, content binary",
    )
    got = sorted(tuple(r) for r in archives.ingest_ledger_archives(arch).collect())
    assert got == [
        ("u", 2, "2024-01-01", "000001", None, 'A;B "SAÚDE"', None, "1.000,00"),
        ("u", 4, "2024-01-01", "3", None, None, None, None),
        ("u", 5, "2024-01-01", None, None, "y", None, None),
    ]


def test_download_jobs_on_tables(spark, sf001):
    kept = downloads.discover_ledger_archives(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in kept] == [1, 2, 3]
    status = downloads.archive_status(spark, sf001)
    assert status.count() == status.select("url", "fetched_at").distinct().count()
    files = {r["path"].rsplit("/", 1)[1]: r["status"] for r in downloads.ledger_file_status(spark, sf001).collect()}
    assert "accepted" in files.values()
    registry = downloads.load_registry_file(spark, sf001)
    assert registry.count() == registry.select("entity_id").distinct().count()
    rows = downloads.consolidate_latest_archives(spark, sf001)
    assert rows.filter("amount <= 0").count() == 0 and rows.filter("name = 'DESCONHECIDO'").count() == 0


def test_copies_of_a_fetch_count_once(spark, sf001):
    from ledgerflow.sources.tables import read_table

    arch = read_table(spark, sf001, "ledger_archives")
    doubled = arch.unionByName(arch)
    assert sorted(map(tuple, archives.archive_status(doubled).collect())) == sorted(map(tuple, archives.archive_status(arch).collect()))
    once = sorted(map(tuple, archives.ingest_ledger_archives(arch).collect()))
    assert sorted(map(tuple, archives.ingest_ledger_archives(doubled).collect())) == once


class Anchors(HTMLParser):
    def __init__(self):
        super().__init__()
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.hrefs.append(dict(reversed(attrs)).get("href"))


@pytest.mark.parametrize(
    "html",
    [
        '<a href="relat&oacute;rio.csv">x</a><a href="pa&ccedil;o&period;csv">x</a>',
        '<a href="x&#38;lt;y.csv">x</a><a href="z&#00000046;csv">x</a><a href="&#x000000000041;.csv">x</a>',
        '<a class="c"href="a.csv">x</a><a title="a > b" href="b.csv">x</a>',
        '<a title=" href=fake.csv " href="real.csv">x</a><a data-href="no.csv">x</a><A HREF = \'c.csv\'>x</A>',
        '<script>if (a <!-- b) {}</script><a href="kept.csv">x</a><!-- <a href="no.csv"> --><a href=d.csv>x</a>',
        "<a\nhref='e.csv'\ntitle='>'>x</a><abbr href=no.csv>x</abbr><a>x</a><a href>x</a>",
    ],
)
def test_anchors_agree_with_an_html_parser(spark, html):
    parser = Anchors()
    parser.feed(html)
    found = listings.page_anchors(pages(spark, [("http://h/", 200, html)])).orderBy("anchor_pos").collect()
    assert [r["href"] or None for r in found] == [h or None for h in parser.hrefs]


def test_the_chosen_member_is_read_and_damage_reported(spark):
    # Made-up archives: two members of one name, and one whose bytes are damaged.
    buf = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buf, "w") as z:
        warnings.simplefilter("ignore")
        z.writestr("a.csv", "REG_ANS;DATA\n1;x\n2;y\n3;z;long\n")
        z.writestr("a.csv", "REG_ANS\n9\n")
    damaged = bytearray(buf.getvalue())
    damaged[damaged.index(b"1;x")] ^= 1
    longer = bytearray(zip_bytes({"a.csv": b"A;B\n1;x\n"}))
    longer[longer.index(b"PK\x01\x02") + 24] += 5  # the directory says that the member is longer than it is
    arch = spark.createDataFrame([("longer", TS, bytes(longer)), ("twice", TS, buf.getvalue()), ("damaged", TS, bytes(damaged)), ("none", TS, zip_bytes({"a.txt": b""})), ("junk", TS, None)],
                                 "url string, fetched_at timestamp, content binary")
    rows, report = archives.ingest_with_report(arch)
    assert sorted((r["url"], r["line_no"], r["reg_ans"]) for r in rows.collect()) == [("twice", 2, "1"), ("twice", 3, "2")]
    got = {r["url"]: (r["member"], r["status"], r["kept_lines"], r["dropped_lines"]) for r in report.collect()}
    assert got == {"longer": ("a.csv", "failed", 0, 0), "twice": ("a.csv", "loaded", 2, 1), "damaged": ("a.csv", "failed", 0, 0), "none": (None, "no_csv", 0, 0), "junk": (None, "unreadable", 0, 0)}


def test_a_quote_within_a_field_quotes_nothing(spark):
    # Made-up file: the second line has four fields, one more than the header.
    text = 'REG_ANS;DESCRICAO;VL_SALDO_FINAL\nx 5";y;z 6";w\n1;"a;b ""c""";2,00\n2;d 5";3,00'
    lines = source_lines(spark, {"/demonstracoes_contabeis/2024/1T2024.csv": text})
    got = sorted((r["line_no"], r["entity_id"], r["description"]) for r in ledger_files.load_ledger_files(lines).collect())
    assert got == [(3, "1", 'a;b "c"'), (4, "2", 'd 5"')]
    assert ledger_files.ledger_file_status(lines).first()["kept_lines"] == 2


def test_all_layouts_are_read_in_one_scan(spark, sf001, capsys):
    rows = steps.read_delimited(spark, sf001)
    headers = rows.sparkSession.read.parquet(f"{sf001}/source_lines.parquet").filter("line_no = 1").select("line").distinct().count()
    rows.explain("simple")
    assert headers > 3 and capsys.readouterr().out.count("FileScan") == 2  # headers and lines
