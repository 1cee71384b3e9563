"""Fetched directory listing pages: file links, the registry link, year folders and the
newest usable ledger archives.

Links come from native regular expressions over the page text, not from an HTML parser. One
pattern finds comments, scripts and anchors in document order, so that none is mistaken for a
part of another, and an anchor's attributes are read one after the other, with their quotes.
Links are the page URL concatenated with the href (no path normalisation) unless the href
starts with 'http'.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.ranking import top_k

# A comment, an element whose content is text, or the opening tag of an anchor; '>' may stand within quotes.
ELEMENTS = r"""(?is)<!--.*?-->|<(script|style|title|textarea)\b[^>]*+>.*?</\1\s*+>|<a(?=[\s/>])(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
# An attribute: its name and its value, with quotes if it has any.
ATTRIBUTE = r"""(?s)([^\s"'>/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
# A character reference: a number, a hexadecimal number, or a name. The ';' at its end may be
# missing, but then a name is one only if no letter, digit or '=' follows.
REFERENCE = r"&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z][A-Za-z0-9]*+(?:;|(?![A-Za-z0-9=])))"
# All characters that have a name in HTML, by name; the older names stand with and without ';'.
NAMED = json.dumps(html5)


def _byte_hex(c):
    return F.lpad(F.hex(c), 2, "0")


def _utf8_char(cp):
    """The character of code point ``cp`` (an int column), built from its UTF-8 bytes."""
    def tail(shift: int):
        return _byte_hex(F.lit(0x80).bitwiseOR(F.shiftright(cp, shift).bitwiseAND(F.lit(0x3F))))

    hexed = (
        F.when(cp < 0x80, _byte_hex(cp))
        .when(cp < 0x800, F.concat(_byte_hex(F.lit(0xC0).bitwiseOR(F.shiftright(cp, 6))), tail(0)))
        .when(cp < 0x10000, F.concat(_byte_hex(F.lit(0xE0).bitwiseOR(F.shiftright(cp, 12))), tail(6), tail(0)))
        .otherwise(F.concat(_byte_hex(F.lit(0xF0).bitwiseOR(F.shiftright(cp, 18))), tail(12), tail(6), tail(0)))
    )
    return F.decode(F.unhex(hexed), "UTF-8")


def decode_references(c):
    """Decode all character references in one pass, so that '&#38;lt;' gives '&lt;'.

    The text is split around the references and joined again with their characters. Unknown
    names and numbers that are no character stay as they are.
    """
    pieces = F.split(c, REFERENCE)
    codes = F.regexp_extract_all(c, F.lit(REFERENCE), 1)
    names = F.from_json(F.lit(NAMED), "map<string,string>")

    def char_of(code):
        digits = F.regexp_replace(code, "^#[xX]?0*|;$", "")
        number = F.when(F.length(digits) <= 7, F.when(code.rlike("^#[xX]"), F.conv(digits, 16, 10)).otherwise(digits)).try_cast("int")
        valid = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
        char = F.when(code.startswith("#"), F.when(valid, _utf8_char(number))).otherwise(F.try_element_at(names, code))
        return F.coalesce(char, F.concat(F.lit("&"), code))

    chars = F.concat(F.transform(codes, char_of), F.array(F.lit("")))
    return F.array_join(F.flatten(F.zip_with(pieces, chars, lambda p, ch: F.array(p, ch))), "")


def page_anchors(pages: DataFrame) -> DataFrame:
    """Every real anchor of every 200 page, in document order: (page_url, anchor_pos, href).

    href is null for an anchor without one; of several, the first counts.
    """
    ok = pages.filter(F.col("status") == 200)
    anchors = F.filter(F.regexp_extract_all("html", F.lit(ELEMENTS), 0), lambda tag: tag.rlike(r"(?i)^<a[\s/>]"))
    tags = ok.select(F.col("url").alias("page_url"), F.posexplode(anchors).alias("anchor_pos", "tag"))
    attributes = F.substring(F.col("tag"), 3, 1 << 30)
    found = F.arrays_zip(F.regexp_extract_all(attributes, F.lit(ATTRIBUTE), 1).alias("name"), F.regexp_extract_all(attributes, F.lit(ATTRIBUTE), 2).alias("value"))
    hrefs = tags.select("page_url", "anchor_pos", F.get(F.filter(found, lambda a: F.lower(a["name"]) == "href"), 0)["value"].alias("value"))
    value = F.regexp_replace("value", r"""(?s)^(["'])(.*)\1$""", "$2")
    return hrefs.select("page_url", "anchor_pos", F.when(F.col("value").isNotNull(), decode_references(value)).alias("href"))


def link_for(page_url, href):
    """The page URL followed by the href, unless the href starts with 'http' (case-sensitive)."""
    return F.when(href.startswith("http"), href).otherwise(F.concat(page_url, href))


def extract_links(pages: DataFrame, suffix: str = ".zip") -> DataFrame:
    """Links on each page whose non-empty href ends with ``suffix`` (ignoring case).

    One row per kept anchor: page_url, position (1, 2, ... among the page's kept anchors)
    and link. Repeated hrefs give repeated rows; a query string breaks the suffix match.
    """
    anchors = page_anchors(pages)
    kept = anchors.filter((F.col("href") != "") & F.lower(F.col("href")).endswith(suffix.lower()))
    w = Window.partitionBy("page_url").orderBy("anchor_pos")
    return kept.select(
        "page_url",
        F.row_number().over(w).alias("position"),
        link_for(F.col("page_url"), F.col("href")).alias("link"),
        "href",
    )


def locate_registry_file(pages: DataFrame, keywords: tuple[str, ...] = ("relatorio", "cadop")) -> DataFrame:
    """Per page, the first '.csv' link whose lower-cased link contains a keyword, else the first link."""
    links = extract_links(pages, ".csv")
    lowered = F.lower(F.col("link"))
    preferred = F.lit(False)
    for k in keywords:
        preferred = preferred | lowered.contains(k)
    # Smallest (not preferred, position) wins: preferred links first, then document order.
    pick = F.min_by("link", F.struct((~preferred).alias("p"), F.col("position")))
    return links.groupBy("page_url").agg(pick.alias("link"))


def year_folders(pages: DataFrame, root_suffix: str = "/demonstracoes_contabeis/", n: int = 3) -> DataFrame:
    """The root listing's year folders: hrefs all digits once '/' is stripped, top ``n`` in
    descending string order, with their year and page URL (root URL + href)."""
    root = pages.filter(F.col("url").endswith(root_suffix))
    anchors = page_anchors(root).filter(F.col("href").isNotNull())
    year = F.regexp_replace(F.col("href"), r"^/+|/+$", "")
    years = anchors.select("page_url", "href", year.alias("year")).filter(F.col("year").rlike("^[0-9]+$"))
    return top_k(years, [F.col("href").desc()], n, "year_rank").select(
        "year_rank", "year", F.concat(F.col("page_url"), F.col("href")).alias("year_url")
    )


def candidate_archives(pages: DataFrame, n_years: int = 3) -> DataFrame:
    """The '.zip' links in the newest year folders, with year and year_rank."""
    zips = extract_links(pages, ".zip").select(F.col("page_url").alias("year_url"), "link")
    return zips.join(F.broadcast(year_folders(pages, n=n_years)), "year_url")


def discover_ledger_archives(candidates: DataFrame, status: DataFrame, n_archives: int = 3) -> tuple[DataFrame, DataFrame]:
    """The newest ``n_archives`` usable archives, walking years and links in descending order.

    ``candidates`` comes from :func:`candidate_archives` and is best stored first, since it is
    read several times and costs the parsing of all pages. ``status`` is the archive status table (see ``archives.archive_status``). A link is
    usable when the latest fetch of exactly that URL has a CSV member; unusable links
    use no slot. Returns (kept: rank, year, link) and the status rows of every link tried:
    the walk stops at the last archive kept.
    """
    newest = status.groupBy("url").agg(F.max_by(F.struct("fetched_at", "member"), "fetched_at").alias("_s"))
    usable = newest.select(F.col("url").alias("link"), F.col("_s.member").isNotNull().alias("usable"))
    walked = candidates.join(usable, "link", "left").withColumn("usable", F.coalesce("usable", F.lit(False)))
    order = [F.col("year_rank").asc(), F.col("link").desc()]
    found = top_k(walked.filter("usable"), order, n_archives, "rank")
    last = found.filter(F.col("rank") == n_archives).agg(F.max(F.struct("year_rank", "link"))).scalar()
    reached = last.isNull() | (F.col("year_rank") < last["year_rank"]) | ((F.col("year_rank") == last["year_rank"]) & (F.col("link") >= last["link"]))
    tried = status.join(walked.filter(reached).select(F.col("link").alias("url")).distinct(), "url", "left_semi")
    return found.select("rank", "year", "link"), tried
