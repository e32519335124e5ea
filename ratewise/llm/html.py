"""Main text of web pages, found by agreement among the pages of a host.

One page alone may mislead: a long comment thread or a list of links can hold more text than
the article.  Pages of a host share a template, so each page scores its containers, and the
host's pages vote on the container's path of tags and classes.  Every page is then read again
and gives the text inside the winning path.  A page without that path uses its own best one.

The winner may be only the largest part of an article, with the title or other sections beside
it.  So it grows to the article element around it, and takes in text of the outermost container
that adds some on at least half of the host's pages.  Links, and text that stays the same while
the article changes, do not count as added.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.tables import schema_of, unpack, write_and_reread
from ratewise.llm.words import pieces

#: Elements whose content is no text, and is skipped up to their end tag.
RAW = "script|style|textarea|title|noscript|template|iframe|object|svg|annotation-xml|annotation|select|xmp"
#: Elements that hold no part of an article.
APART = frozenset("nav header footer aside form button dialog menu label fieldset datalist".split())
#: Elements that can hold an article.
CONTAINERS = frozenset("body article main section div td".split())
BLOCKS = CONTAINERS | APART | frozenset(
    "html head p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote table thead tbody tfoot tr th caption figure "
    "figcaption hr address details summary center hgroup search".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that starts ends open elements of these kinds, as their end tags may be left out.
ENDS = {k: frozenset([k]) for k in ("li", "option")} | {
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "td": frozenset(["td", "th"]),
    "th": frozenset(["td", "th"]),
    "tr": frozenset(["td", "th", "tr"]),
}
#: Words in class and id names of page parts that are no article text ...
NOISE = re.compile(
    r"ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|"
    r"share|sharing|social|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|comments?|disqus|respond|"
    r"replies|related|recommended|teasers?|trending|widgets?|skip"
)
#: ... unless the name has other words than these: `related-posts` is noise, `text-widget-editor` is not.
COMPANIONS = frozenset(
    "area bar block body bottom box button buttons container content entry form header icons inner item items js left link "
    "links list main media meta page post posts right row section site slot stories thread title top user wrap wrapper".split()
)
#: Such words that also tell an article element from the article.
ASIDE = re.compile(r"ads?|advert\w*|sponsor\w*|promo\w*|comments?|replies|related|recommended|teasers?|trending")
#: Open elements that are kept apart; deeper ones count as text of the last.
MAX_DEPTH = 512
# Quotes count only after an equals sign, and a tag without an end runs to the end of the page.
ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})(?=[\s/>]){ATTRIBUTES}(?:>.*?(?:</(?P=raw)\s*+>|\Z)|\Z)|<[!?][^>]*+(?:>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>{ATTRIBUTES})(?:>|\Z)",
    re.I | re.S,
)
NAMED = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\s*+(?:=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
STEP = ">"


@lru_cache(1 << 14)
def is_noise(names: str, noise: re.Pattern = NOISE) -> bool:
    """Whether one of several class or id names says that an element is no part of the article."""
    for name in names.split():
        words = [word for word in re.split(r"[-_\d]+", name) if word and word not in COMPANIONS]
        if words and all(noise.fullmatch(word) for word in words):
            return True
    return False


def _open(tag: str, rest: str) -> tuple[str, bool]:
    """The step that an element adds to a path, and whether it stands apart from the article."""
    names = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in NAMED.finditer(rest)} if rest.strip() else {}
    classes = ".".join(sorted(re.sub(r"\d+", "#", names.get("class", "")).split()))
    noise = ASIDE if tag == "article" else NOISE
    apart = tag in APART or (
        tag not in ("html", "body", "main") and (is_noise(names.get("class", ""), noise) or is_noise(names.get("id", ""), noise))
    )
    return (f"{tag}.{classes}" if classes else tag), apart or names.get("hidden") is not None or names.get("aria-hidden") == "true"


def blocks_of(html: str) -> list[tuple[str, str, int]]:
    """Blocks of text of a page in order: path of the container, text, and characters in links.

    Navigation, forms, adverts, comments and the like are left out.  Unclosed and misplaced
    tags are read the way browsers do in simple cases.
    """
    out: list[tuple[str, str, int]] = []
    open_: list[tuple[str, str, bool]] = []  # tag, path of the container, apart
    too_deep: dict[str, int] = defaultdict(int)
    inline = 0  # open elements inside a block that stands apart as a whole
    path, apart, in_link, parts, linked = "", False, False, [], 0

    def flush() -> None:
        nonlocal parts, linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                out.append((path, text, linked))
        parts, linked = [], 0

    def close(upto: int) -> None:
        nonlocal path, apart, inline
        if upto < len(open_):
            inline -= sum(tag not in BLOCKS for tag, _, _ in open_[upto:]) if inline else 0
            del open_[upto:]
            path, apart = (open_[-1][1], open_[-1][2]) if open_ else ("", False)

    def last(tags: frozenset[str] | set[str]) -> int | None:
        return next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] in tags), None)

    at = 0
    for m in MARKUP.finditer(html):
        if m.start() > at and not apart:
            text = html[at : m.start()]
            parts.append(text)
            linked += len(text) if in_link else 0
        at = m.end()
        if m["tag"] is None:
            continue
        tag = m["tag"].lower()
        if tag == "a":
            in_link = not m["end"]
        if tag not in BLOCKS:
            if tag == "br":
                parts.append(" ")
            elif m["end"]:
                if inline and (match := last({tag})) is not None and not any(t in BLOCKS for t, _, _ in open_[match:]):
                    close(match)
            elif tag not in VOID and len(open_) < MAX_DEPTH and (inline or len(m["rest"]) > 3 and _open(tag, m["rest"])[1]):
                open_.append((tag, path, True))
                apart, inline = True, inline + 1
            continue
        flush()
        if m["end"]:
            if too_deep[tag]:
                too_deep[tag] -= 1
            elif (match := last({tag})) is not None:
                close(match)
            continue
        ends = ENDS.get(tag, frozenset()) | {"p"}
        for i in range(len(open_) - 1, -1, -1):
            if open_[i][0] in ends:
                close(i)
            elif open_[i][0] in CONTAINERS or open_[i][0] in ("ul", "ol", "dl", "table"):
                break
        if tag in VOID or m["rest"].endswith("/") and tag not in CONTAINERS:
            continue
        if len(open_) >= MAX_DEPTH:
            too_deep[tag] += 1
            continue
        step, noise = _open(tag, m["rest"])
        if tag in CONTAINERS:
            path = path + STEP + step if path else step
        apart = apart or noise
        open_.append((tag, path, apart))
    if at < len(html) and not apart:
        parts.append(html[at:])
    flush()
    return out


def container_scores(blocks: list[tuple[str, str, int]]) -> dict[str, float]:
    """Share of the page's text that each container holds, links excluded.

    Text counts fully for its own container and half for each next one above it.
    """
    scores: dict[str, float] = defaultdict(float)
    for path, text, linked in blocks:
        gain = float(max(0, len(text) - linked))
        while path and gain >= 1:
            scores[path] += gain
            path, gain = path.rpartition(STEP)[0], gain / 2
    total = sum(len(text) for _, text, _ in blocks) or 1
    return {path: score / total for path, score in scores.items()}


def is_prose(text: str, linked: int) -> bool:
    """Whether at most half of a block is link text."""
    return 2 * linked <= len(text)


def text_around(blocks: list[tuple[str, str, int]]) -> tuple[dict[str, int], dict[str, int]]:
    """Digests of the prose inside each container, and of what the next one above adds to it.

    Containers to which nothing is added are not in the second result.
    """
    inside: dict[str, tuple[int, int]] = {}  # blocks, and the sum of their digests
    for path, text, linked in blocks:
        at = path
        while at and at not in inside:
            inside[at] = (0, 0)
            at = at.rpartition(STEP)[0]
        if path and is_prose(text, linked):
            n, digest = inside[path]
            inside[path] = (n + 1, digest + crc32(text.encode("utf-8", "replace")))
    for path in sorted(inside, key=len, reverse=True):
        if above := path.rpartition(STEP)[0]:
            inside[above] = (inside[above][0] + inside[path][0], inside[above][1] + inside[path][1])
    added = {}
    for path, (n, digest) in inside.items():
        above = path.rpartition(STEP)[0]
        if above and inside[above][0] > n:
            added[path] = inside[above][1] - digest
    return {path: digest for path, (_, digest) in inside.items()}, added


def article_around(path: str) -> str:
    """The outermost article element on a path, or the path itself."""
    steps = path.split(STEP)
    n = next((i for i, step in enumerate(steps, 1) if step.partition(".")[0] == "article"), len(steps))
    return STEP.join(steps[:n])


def main_text(blocks: list[tuple[str, str, int]], path: str | None, around: str | None = None) -> str:
    """Text inside `path` or the article around it, and prose inside the container `around`.

    A page without such a path uses its own best container and all prose around it.
    """
    within = lambda at, p: at == p or at.startswith(p + STEP)
    if not path or not any(within(at, path) for at, _, _ in blocks):
        scores = container_scores(blocks)
        if not scores:
            return "\n".join(text for at, text, _ in blocks if not at)
        path = min(scores, key=lambda p: (-scores[p], p))
        around = path.partition(STEP)[0]
    path = article_around(path)
    end = max((i for i, (at, _, _) in enumerate(blocks) if within(at, path)), default=0)
    # After the article, containers with links of their own announce other pages.
    announcing = {at for at, text, linked in blocks[end:] if not is_prose(text, linked)}
    return "\n".join(
        text
        for i, (at, text, linked) in enumerate(blocks)
        if within(at, path) or around and within(at, around) and is_prose(text, linked) and (i < end or at not in announcing)
    )


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            votes = []
            for host, html in zip(piece.column("host").to_pylist(), piece.column("text").to_pylist()):
                blocks = blocks_of(html or "")
                scores, (inside, added) = container_scores(blocks), text_around(blocks)
                votes += [(host, path, scores.get(path, 0.0), inside[path], added.get(path)) for path in scores.keys() | added.keys()]
            columns = zip(*votes) if votes else [()] * 5
            types = [pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, types)], ["host", "path", "score", "inside", "added"]
            )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            pages = zip(*[piece.column(c).to_pylist() for c in ("text", "path", "around")])
            texts = pa.array([main_text(blocks_of(html or ""), path, around) for html, path, around in pages], pa.string())
            yield pa.RecordBatch.from_arrays([piece.column("row"), texts], ["row", "text"])


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """`pages` with column `text` in place of the HTML: the article of each page.

    Blocks of text are joined by newlines in page order; white space inside a block becomes one
    space, and character references are decoded.  A null, empty or textless page gives an empty
    text.  Pages whose address has no host vote together.  Equal rows each vote and each give a
    row.  Votes of a host are summed before they are shuffled, so a host may have any number of
    pages.
    """
    host = F.coalesce(F.lower(F.regexp_extract(pages[url], r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    packed = pages.select(F.struct(*[pages[c] for c in pages.columns if c != html]).alias("row"), host.alias("host"), pages[html].alias("text"))
    votes = packed.select("host", "text").mapInArrow(_votes, "host string, path string, score double, inside bigint, added bigint")
    summed = votes.groupBy("host", "path").agg(
        F.round(F.sum("score"), 6).alias("score"),
        F.count("*").alias("n"),
        F.count("added").alias("n_added"),
        # Text that is the same on all pages belongs to the template, unless the pages do not differ at all.
        ((F.min("added") < F.max("added")) | (F.min("inside") == F.max("inside"))).alias("changes"),
    )
    best = F.max(F.struct("score", F.length("path").alias("depth"), "path", "n")).over(Window.partitionBy("host"))
    above = F.startswith(F.concat(F.col("best.path"), F.lit(STEP)), F.concat("path", F.lit(STEP)))
    grows = above & F.col("changes") & (2 * F.col("n_added") >= F.col("best.n"))
    # Of the containers above each other, the outermost has the shortest path, which sorts first.
    grown = summed.withColumn("best", best).groupBy("host").agg(
        F.max("best.path").alias("path"), F.regexp_replace(F.min(F.when(grows, F.col("path"))), f"{STEP}[^{STEP}]*$", "").alias("around")
    )
    # As a table its size is known, so pages are shuffled by host only if there are very many hosts.
    winners = write_and_reread(grown, "host-paths")
    texts = packed.join(winners, "host", "left").mapInArrow(_extract, f"{schema_of(packed, 'row')}, text string")
    return unpack(texts, pages.drop(html), {"text": F.col("text")})
