"""Main text of web pages by differencing each page with those of the nearest addresses.

1. Markup gives each page's lines of text, one per block. Elements that are
   never the article (menus, footers, forms, comments, scripts, adverts and
   the like) are left out. Of a page with an ``article`` or ``main`` element
   only what stands in it is taken.
2. All pages of one host are ordered by address. The lines of each are aligned
   with those of its neighbours by longest common subsequence, and lines they
   share are the site's, not the page's: they go.
3. Articles quote each other, so in an ``article`` or ``main`` element only
   lines in bare boxes (``div``, ``section``) that both neighbours share go;
   paragraphs, headings, lists and tables are text, also when repeated.

Copies of a page tell nothing about its frame, so its neighbours are the
nearest ones with other lines.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.DOTALL
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Elements whose content is not text.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "select", "object"}
# Elements that are never part of an article.
FRAME = {"nav", "aside", "footer", "form", "dialog", "button", "menu"}
# Elements that do not end a line.
INLINE = set(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter nobr
    output picture progress q ruby rp rt s samp small source span strike strong sub sup time tt u var wbr""".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Words that name elements with reader comments, in their class, id or role.
COMMENTS = {"comment", "comments", "disqus", "replies", "respond"}
# Words that name other elements beside the article.
BESIDE = set(
    """ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs cookie cookies consent footer menu
    navbar navigation nav newsletter notice notices popup promo promoted related share sharing sidebar social
    sponsor sponsored subscribe toolbar widget complementary contentinfo search""".split()
)
# Words that say where such an element stands or what shape it has, and nothing about its content.
SHAPE = set(
    """area bar block bottom box btn button buttons col column container content footer form group header inner
    item items js left links list main outer page panel right row section side site slot thread top unit wrap
    wrapper""".split()
)
# Elements that say nothing about what stands in them.
BOXES = {"div", "section"}
COPY = 0.8  # pages that share more of their text than this are copies


def named(attributes: str, words: set[str]) -> bool:
    """Whether a class, id or role of an element names one of ``words`` and nothing but them and its shape.

    ``cookie-notice`` and ``ad-slot-2`` name parts of a site; ``social-policy`` and ``ad-hoc`` name a topic.
    """
    for found in NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            parts = {w for w in re.split(r"[^a-z]+", name) if w}
            if parts & words and parts <= words | BESIDE | SHAPE:
                return True
    return False


def page_lines(page: str | None) -> tuple[list[str], bool]:
    """The lines of text of a page, and whether they stand in an ``article`` or ``main`` element."""
    lines, _, sure = boxed_lines(page)
    return lines, sure


def boxed_lines(page: str | None) -> tuple[list[str], list[int], bool]:
    """As :func:`page_lines`, with the places of the lines that a bare box holds directly."""
    page = page or ""
    inside, outside, parts = [], [], []
    boxed, block = [], ""
    articles = at = 0
    skipped, depth, comments = None, 0, False

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            if articles and block in BOXES:
                boxed.append(len(inside))
            (inside if articles else outside).append(text)

    raw_end = 0
    for tag in TAG.finditer(page):
        if tag.start() < raw_end:
            continue
        if not skipped:
            parts.append(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in RAW and not closing and not tag[3].endswith("/"):
            stop = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            raw_end = at = stop.end() if stop else len(page)
            continue
        main = name in ("article", "main")
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
            if depth == 0 or (skipped == "p" and name not in INLINE):  # a paragraph ends at the next block
                skipped = None
                if closing or name == "p":
                    continue
            elif not (main and not closing and not comments):
                continue
            skipped = None
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        end_line()
        block = "" if closing else name
        if closing:
            articles -= main and articles > 0
            continue
        comments = named(tag[3], COMMENTS)
        beside = name in FRAME or comments or (name not in ("html", "body", "main", "article") and named(tag[3], BESIDE))
        if (beside or (name == "header" and not articles)) and name not in VOID:
            skipped, depth, block = name, 1, ""
        elif main:
            articles += 1
    if not skipped:
        parts.append(page[max(at, raw_end) :])
        end_line()
    return (inside, boxed, True) if inside else (outside, [], False)


def shared_lines(a: list[str], b: list[str]) -> list[int]:
    """Places in ``a`` of the longest common subsequence of two lists of lines.

    A line that comes several times is told apart by its count, so each line
    has one partner at most and the subsequence is the longest rising run.
    """

    def counted(lines: list[str]) -> list[tuple[str, int]]:
        seen: Counter = Counter()
        return [(x, seen.update([x]) or seen[x]) for x in lines]

    places = {x: i for i, x in enumerate(counted(b))}
    tails, ends, before = [], [], {}
    for i, x in enumerate(counted(a)):
        if (place := places.get(x)) is not None:
            n = bisect_left(tails, place)
            before[i] = ends[n - 1] if n else None
            tails[n : n + 1], ends[n : n + 1] = [place], [i]
    found, i = [], ends[-1] if ends else None
    while i is not None:
        found.append(i)
        i = before[i]
    return found[::-1]


def _difference(lines: list, sizes: list[int], boxed: list[int] | None, others: list[list]) -> list[int]:
    """Places of the lines that a page shares with the pages beside it.

    ``boxed`` is None for a page without an article element. Of one with it,
    only these places can go, and only if the pages on both sides share them.
    """
    if boxed == []:
        return []
    total = sum(sizes)
    found = [set(shared_lines(lines, other)) for other in others]
    found = [places for places in found if sum(sizes[i] for i in places) <= COPY * total]
    if boxed is None:
        return sorted(set().union(*found))
    return sorted(set(boxed).intersection(*found)) if len(found) == 2 else []


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """page_id and ``drop`` of pages that lose lines, for pages in order of host and address; keeps the ids of one run of copies at a time.

    ``lines`` holds texts, or digests with their texts' lengths in ``sizes``;
    ``boxed`` is as in :func:`_difference`, and None without that column.
    """
    before = None
    run: tuple | None = None  # host, lines, their sizes, boxed places, ids of the pages with these lines

    def finished(after: list | None) -> Iterator[pd.DataFrame]:
        drop = _difference(*run[1:4], [x for x in (before, after) if x is not None])
        for i in range(0, len(run[4]) if drop else 0, 10_000):
            ids = run[4][i : i + 10_000]
            yield pd.DataFrame({"page_id": ids, "drop": [drop] * len(ids)})

    for pages in batches:
        if "sizes" not in pages:
            pages = pages.assign(sizes=[[len(x) for x in lines] for lines in pages["lines"]], boxed=None)
        columns = (pages[c] for c in ("page_id", "host", "lines", "sizes", "boxed"))
        for page_id, host, lines, sizes, boxed in zip(*columns, strict=True):
            lines, boxed = list(lines), None if boxed is None else list(boxed)
            if run and run[0] == host and run[1] == lines and run[3] == boxed:
                run[4].append(page_id)
                continue
            if run:
                same_host = run[0] == host
                yield from finished(lines if same_host else None)
                before = run[1] if same_host else None
            run = (host, lines, list(sizes), boxed, [page_id])
    if run:
        yield from finished(None)


def _digest(line: str) -> int:
    return int.from_bytes(blake2b(line.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` (blocks joined by newlines, white
    space inside a block made one space) and ``n_chars``. Null, empty and
    text-free pages give an empty text. Repeated pages get the same text. Of
    pages without an address, or alone on their host, nothing is known to be
    shared, and all lines stay. Where the order of pages is split between
    tasks, a page has one neighbour instead of two.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for page_id, url, page in zip(rows["page_id"], rows["url"], rows["html"], strict=True):
                lines, boxed, sure = boxed_lines(page)
                if lines:
                    found.append((page_id, url, [*map(_digest, lines)], [*map(len, lines)], boxed if sure else None))
            yield pd.DataFrame(found, columns=["page_id", "url", "lines", "sizes", "boxed"])

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for page, drop in zip(rows["html"], rows["drop"], strict=True):
                gone = set() if drop is None else set(drop)
                out.append("\n".join(x for i, x in enumerate(page_lines(page)[0]) if i not in gone))
            yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": out})

    address = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)([^?#]*)"
    order = ["host", "path", "url", "page_id"]
    digested = "page_id long, url string, lines array<long>, sizes array<int>, boxed array<int>"
    lines = pages.where("url is not null").mapInPandas(digests, digested)
    lines = lines.withColumn("host", F.lower(F.regexp_extract("url", address, 1)))
    lines = lines.withColumn("path", F.regexp_extract("url", address, 2)).checkpoint()
    ordered = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    shared = ordered.select("page_id", "host", "lines", "sizes", "boxed").mapInPandas(_compare, "page_id long, drop array<int>")
    shared = shared.dropDuplicates(["page_id"]).checkpoint()
    found = pages.join(shared, "page_id", "left").mapInPandas(texts, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
