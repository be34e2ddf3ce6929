"""Main text of web pages, by paths that the pages of a host agree on.

Every page proposes the container that holds most of its running text, as a
path of tags and classes without numbers. The pages of a host vote in Spark, and
each page is then read again with the host's winning path. A page whose own text
is short, or whose adverts are long, so still gives the right part.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import new_run_dir, ship_package

#: Elements whose content is never text of the page.
UNREAD = "script|style|noscript|template|svg|math|iframe|object|canvas|textarea|select|button|title"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNREAD})(?=[\s/>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*?)>|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?",
                       re.IGNORECASE)

CONTAINERS = frozenset("body div section article main nav aside header footer form figure "
                       "blockquote table details dialog menu".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd tr td th thead tbody tfoot caption pre figcaption "
    "address fieldset legend summary hr html head".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("br img hr input meta link area base col embed source track wbr".split())
#: Containers with these tags are never the article.
FRAME = frozenset("nav aside footer dialog menu".split())
#: Tags, and words in classes, ids and roles, of parts that are not the article.
BOILERPLATE = frozenset(
    "nav aside footer form dialog menu navigation navbar breadcrumb breadcrumbs pagination pager "
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner popup modal "
    "sidebar widget related recommended share sharing social newsletter subscribe signup login "
    "cookie cookies consent gdpr notice alert comment comments reply replies respond disqus "
    "complementary contentinfo search toolbar skip hidden".split())

#: First words of classes and ids of what readers wrote, and words after them that
#: speak of the page instead, as in "comments-open".
READERS = frozenset("comment comments commentlist reply replies respond disqus".split())
SETTINGS = frozenset("open closed on off enabled disabled count link".split())


def of_readers(names: str) -> bool:
    """Whether a container's class or id names it as reader comments, however long they are."""
    for name in names.lower().split():
        first, *rest = re.split(r"[^a-z]+", name)
        if first in READERS and SETTINGS.isdisjoint(rest):
            return True
    return False


def blocks_of(page: str) -> list[tuple[tuple[str, ...], bool, str, int]]:
    """The blocks of a page in order: container path, read or not, text, link characters.

    A block within boilerplate is not read; neither is a page header, but for
    its headings, which may be the article's. Names only tell boilerplate from
    containers that hold less than half of the running text: a layout's name may
    speak of its sidebar, and a form may enclose the page.
    """
    blocks = [block for block in named_blocks(page) if block[1] is not None]
    held: Counter = Counter()
    for _, named, words, linked in blocks:
        held.update(dict.fromkeys([-1, *named], len(words) - linked))
    small = {number for number, n in held.items() if 2 * n <= held[-1]}
    return [(path, small.isdisjoint(named), words, linked)
            for path, named, words, linked in blocks]


def named_blocks(page: str) -> Iterator[tuple[tuple[str, ...], list[int] | None, str, int]]:
    """Blocks with the numbered containers around them that have names of boilerplate.

    None stands for a block in a container that is hidden or belongs to the frame.
    """
    path: list[str] = []
    # tag, never read, number if named like boilerplate, number if named like a header
    kinds: list[tuple[str, bool, int, int]] = []
    opened = 0
    text: list[str] = []
    link, linked, heading = False, 0, False
    at = 0

    def block():
        nonlocal text, linked
        words = " ".join(html.unescape("".join(text)).split())
        result = None
        if words:
            named = [kind[2] for kind in kinds if kind[2]]
            if not heading:
                named += [kind[3] for kind in kinds if kind[3]]
            result = (tuple(path), None if any(kind[1] for kind in kinds) else named,
                      words, min(linked, len(words)))
        text, linked = [], 0
        return result

    for match in TOKEN.finditer(page):
        if match.start() > at:
            text.append(page[at:match.start()])
            linked += link * (match.start() - at)
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            link = not match[2]
        if tag not in BLOCKS:
            continue
        if found := block():
            yield found
        link, closing = False, bool(match[2])
        heading = tag in HEADINGS and not closing
        if tag not in CONTAINERS:
            continue
        if closing:
            for k in range(len(kinds) - 1, -1, -1):
                if kinds[k][0] == tag:
                    del kinds[k:], path[k:]
                    break
            continue
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(match[4])}
        words = set(re.split(r"[^a-z]+", " ".join(
            names.get(k, "") for k in ("class", "id", "role")).lower()))
        hidden = "hidden" in names or names.get("aria-hidden") == "true" or \
            "display:none" in names.get("style", "").replace(" ", "")
        # the page's own body is read whatever its classes say
        opened += 1
        inner = tag != "body"
        never = hidden or tag in FRAME or of_readers(f"{names.get('class', '')} {names.get('id', '')}")
        kinds.append((tag, inner and never,
                      opened * (inner and (tag in BOILERPLATE or bool(words & BOILERPLATE))),
                      opened * (inner and (tag == "header" or "header" in words))))
        general = sorted({re.sub(r"\d+", "0", c) for c in names.get("class", "").lower().split()})
        path.append(".".join([tag, *general]))
    if at < len(page):
        text.append(page[at:])
    if found := block():
        yield found


def main_container(blocks: list, least_share: float = 0.6) -> str:
    """Path of the innermost container with ``least_share`` of the running text."""
    score: Counter = Counter()
    for path, read, words, linked in blocks:
        if read:
            for depth in range(len(path) + 1):
                score[path[:depth]] += len(words) - linked
    total = score[()]
    return ">".join(max((path for path, n in score.items() if n >= least_share * total),
                        key=len, default=()))


def with_surroundings(blocks: list, wanted: tuple[str, ...], most_linked: float = 0.3) -> list[str]:
    """The blocks of a container, and of those around it while they add text with few links.

    All of an article element is the article. Of other containers around it, only what
    comes before it is added, as its headline and lead: what follows may be a side
    column. Of the page's own body, only text that is in no other container is added.
    """
    inside = {i for i, (path, read, _, _) in enumerate(blocks) if read and path[:len(wanted)] == wanted}
    for depth in range(len(wanted) - 1, 0, -1) if inside else ():
        around = wanted[:depth]
        tag = around[-1].split(".")[0]
        added = {i for i, (path, read, _, _) in enumerate(blocks)
                 if read and (path == around if tag == "body" else path[:depth] == around)
                 and (tag == "article" or i < min(inside))} - inside
        if sum(blocks[i][3] for i in added) > most_linked * sum(len(blocks[i][2]) for i in added):
            break
        inside |= added
    return [blocks[i][2] for i in sorted(inside)]


def text_within(blocks: list, paths: list[str]) -> str:
    """The blocks in the first of the containers that fits the page, one per line.

    A host may have several layouts. A path fits if it holds at least half as much text
    as any other one, the page's own proposal included.
    """
    paths = [*paths, main_container(blocks)]
    found = ["\n".join(with_surroundings(blocks, tuple(p.split(">")) if p else ())) for p in paths]
    most = max(map(len, found))
    return next(text for text in found if 2 * len(text) >= most)


def host_paths(pages: DataFrame, most: int = 5) -> DataFrame:
    """The container paths that most pages of each host propose, best first."""
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = Counter((host, main_container(blocks_of(page or "")))
                            for host, page in zip(*(c.to_pylist() for c in batch.columns)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()),
                 pa.array(list(votes.values()), pa.int64())], names=["host", "path", "votes"])

    votes = pages.select("host", "html").mapInArrow(propose, "host string, path string, votes bigint") \
        .where("path != ''").groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    best = Window.partitionBy("host").orderBy(F.col("votes").desc(), "path")
    return votes.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most) \
        .groupBy("host").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "path"))),
                                         lambda x: x["path"]).alias("paths"))


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page row: ``page_id``, ``url``, ``text``, ``n_chars``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line feeds. A null html gives an empty text.
    Pages without a host vote together; equal votes go by the path's name. A page
    whose text is elsewhere than its host's paths is read by its own proposal.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    folder = new_run_dir(spark, "html")
    host_paths(pages).write.parquet(folder)  # small, and its size is then known to the join

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, paths in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                blocks = blocks_of(page or "")
                texts.append(text_within(blocks, paths or []))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.join(spark.read.parquet(folder), "host", "left") \
        .select("page_id", "url", "html", "paths") \
        .mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
