"""Main text of web pages, by the template that the pages of a host share.

Every container element of a page (``div``, ``nav``, ``article`` ...) is a token,
named by its path. Tokens of a host that occur equally often on each of its
pages form an equivalence class; a class with several tokens on several pages
is part of the template, and the tokens' paths nest the classes. What lies
between template tokens are slots. A slot that holds mostly links belongs to the
template too; so does one with the same text on at least half of the host's
pages, and one whose element names say what it is, such as a footer. The text of
the others is kept. Pages with equal text count once, so copies of an article
don't pass for a template.

The vectors of occurrences are never gathered: a token's is a sum of hashes
over the pages, so a host with a third of all pages costs no more memory.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from hashlib import blake2b
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import attach, checkpointed

_PART = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*|[^>]*)(?:>|$)|<[!?/][^>]*(?:>|$)|([^<]+|<)",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.I)
CONTAINERS = frozenset(
    "html head title body main article section div nav header footer aside form menu dialog template noscript svg button select textarea iframe table ul ol".split()
)
INLINE = frozenset("""a abbr acronym area b bdi bdo big cite code data del dfn em font i img input ins kbd label map mark meter nobr output picture progress q rb rp rt rtc
    ruby s samp small source span strike strong sub sup time track tt u var wbr""".split())
#: Elements, and names in their class, id or role, that never hold the main text.
NOT_TEXT = frozenset("head title nav footer aside form menu dialog template noscript svg button select textarea iframe".split())
NOT_TEXT_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar menu nav navbar navigation breadcrumb
    breadcrumbs masthead header footer cookie cookies consent notice notices popup modal newsletter subscribe share social related
    comment comments disqus widget login site-header site-footer site-navigation main-navigation main-nav nav-menu cookie-banner
    cookie-notice cookie-consent share-buttons social-share related-posts comment-list comments-area newsletter-signup""".split()
)
#: Elements around the text, whose names speak of the layout: a body with the class "sidebar" has one.
AROUND_TEXT = frozenset("html body main article".split())



class Level(NamedTuple):
    """An open element: a hash of the path to it, and what its elements and the template say of the text in it."""

    path: int = 0
    in_article: bool = False
    apart: bool = False
    template: bool = False


def _inside(outer: Level, element: str, template: Mapping[int, bool]) -> Level:
    """The level of ``element`` in ``outer``. An article's own header is text, by its tag or its name."""
    tag, *names = element.split(".")
    path = int.from_bytes(blake2b(b"%d/" % outer.path + element.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
    banned = NOT_TEXT_NAMES - {"header"} if outer.in_article else NOT_TEXT_NAMES
    apart = tag in NOT_TEXT or (tag not in AROUND_TEXT and not banned.isdisjoint(names)) or (tag == "header" and not outer.in_article)
    return Level(path, outer.in_article or tag in ("article", "main"), outer.apart or apart, template.get(path, outer.template))


def blocks(page: str, template: Mapping[int, bool] = {}, opened: Counter[Level] | None = None) -> Iterator[tuple[Level, str, int]]:
    """The blocks of text of a page: where they are, text with single spaces, characters inside links.

    ``template`` says of a path whether its slot is dropped; ``opened`` counts how often each path is opened.
    """
    path: list[str] = []
    levels = [Level()]
    text: list[str] = []
    linked = depth = 0

    def end() -> Iterator[Block]:
        found = " ".join("".join(text).split())
        if found:
            yield levels[-1], found, min(linked, len(found))

    for m in _PART.finditer(page):
        raw, closing, tag, attributes, words = m.groups()
        if words:
            words = html.unescape(words)
            text.append(words)
            linked += len(words) if depth else 0
            continue
        if not tag and not raw:
            continue
        tag = (tag or raw).lower()
        if tag in INLINE:
            depth = max(depth + (-1 if closing else 1), 0) if tag == "a" else depth
            continue
        yield from end()
        text, linked = [], 0
        if tag not in CONTAINERS:
            continue
        if closing:
            same = [i for i, element in enumerate(path) if element.partition(".")[0] == tag]
            del path[same[-1] if same else len(path) :], levels[len(path) + 1 :]
        elif not attributes.endswith("/"):
            # Numbers tell pages apart, not templates; dots and slashes separate the parts of a path.
            names = sorted({re.sub(r"\d+", "0", re.sub(r"[./_]", "-", n)) for value in _NAMED.findall(attributes) for n in html.unescape(value).lower().split()})
            path.append(".".join([tag, *names]))
            levels.append(_inside(levels[-1], path[-1], template))
            if opened is not None:
                opened[levels[-1]] += 1
    yield from end()


def main_text(page: str, template: Mapping[int, bool]) -> str:
    """The kept blocks of a page, joined by spaces; ``template`` says of a path whether its slot is dropped.

    If most of the text lies in article or main elements, only that counts.
    """
    kept = [(at.in_article, text) for at, text, _ in blocks(page, template) if not at.template and not at.apart]
    weight = sum(len(text) if inside else -len(text) for inside, text in kept)
    return " ".join(text for inside, text in kept if inside or weight < 0)


def host_templates(pages: DataFrame, min_pages: int = 3, share: float = 0.5) -> DataFrame:
    """For every ``host`` with a template: ``pages`` and ``slots``, the template's paths and whether each is dropped.

    ``pages`` has ``host``, ``page`` (a number) and ``html``. A text that never
    changes is dropped where it is on ``min_pages`` different pages and on a
    ``share`` of all different pages of the host.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["host", "page", "path", "article", "times", "chars", "linked", "words", "content"]
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                found = []
                for host, page, source in zip(*(c.to_pylist() for c in part.columns)):
                    times, chars, linked, words = Counter(), Counter(), Counter(), {}
                    content = blake2b(digest_size=8)
                    for at, text, links in blocks(source or "", opened=times):
                        chars[at] += len(text)
                        linked[at] += links
                        written = text.encode("utf-8", "replace")
                        words[at] = words.get(at, 0) ^ crc32(written)
                        content.update(written + b"\n")
                    # The empty path stands for the page itself.
                    if words:
                        times[Level()] = 1
                    whole = int.from_bytes(content.digest(), "big", signed=True)
                    found += [(host, page, t.path, t.in_article, n, chars[t], linked[t], words.get(t, 0), whole) for t, n in times.items()]
                if found:
                    yield pa.record_batch([pa.array(c) for c in zip(*found)], names=names)

    schema = "host string, page bigint, path bigint, article boolean, times bigint, chars bigint, linked bigint, words bigint, content bigint"
    found = pages.select("host", "page", "html").mapInArrow(tokens, schema)
    every = found.groupBy("host", "path").agg(
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"),
        F.count("*").alias("on"),
        F.sum("chars").alias("chars"),
        F.sum("linked").alias("linked"),
        (F.min("words") == F.max("words")).alias("same"),
        F.max("article").alias("article"),
        F.count_distinct("content").alias("different"),
    )
    every = checkpointed(every)
    token, hosts = every.where("path != 0"), every.where("path = 0").select("host", F.col("different").alias("_all"))
    classes = token.groupBy("host", "vector").agg(F.count("*").alias("tokens"))
    valid = token.join(classes, ["host", "vector"]).where((F.col("tokens") > 1) & (F.col("on") >= min_pages)).join(hosts, "host")
    common = (F.col("different") >= min_pages) & (F.col("different") >= share * F.col("_all"))
    links = 2 * F.col("linked") > F.col("chars")
    # Texts that never change say nothing where all pages are copies of one.
    slots = valid.where("chars > 0").groupBy("host").agg(F.max("on").alias("pages"), (~F.every("same")).alias("varied"), F.collect_list(F.struct("path", "article", (F.col("same") & common).alias("same"), links.alias("links"))).alias("found"))
    dropped = F.transform("found", lambda s: F.struct(s["path"], ~s["article"] & (s["links"] | (s["same"] & F.col("varied")))))
    return slots.select("host", F.map_from_entries(dropped).alias("slots"), "pages")


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_pages: int = 3) -> DataFrame:
    """Identifier, url and main ``text`` of every page.

    Pages without a host are one group. Pages of hosts too small for a template
    are judged by element names alone. A null or empty page has an empty text.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^\s*(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"), host.alias("host"))
    templates = checkpointed(host_templates(rows.withColumn("page", F.xxhash64("id", "url")), min_pages))
    rows = attach(rows, templates, ["host"], size="pages", spread="id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                texts = [main_text(p or "", dict(t or ())) for p, t in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string())], names=[id_col, url_col, "text"])

    kinds = dict(pages.dtypes)
    kept = rows.select("id", "url", "html", "slots")
    return kept.mapInArrow(extract, f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, text string")
