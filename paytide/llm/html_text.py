"""Main text of web pages, with wrappers inferred from all pages of a host.

Pages of one host that are built from the same containers come from one template. Each page is read as a
stream of tags and texts in which neighbouring copies of one shape become a repeated group. What the pages
of a template have in a place is then counted over their different articles: a text or a whole group that
stays the same on most of them belongs to the template and is no article text; all others are slots. Of
the slots, those in menus, footers, adverts and the like are left out by the names of their tags and
classes.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.session import freeze

#: Tags and texts in the longest group that may repeat.
LONGEST_GROUP = 16

#: Different articles that must agree before a text counts as part of the template.
PAGES_THAT_AGREE = 3

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|svg|textarea)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CONTAINER = re.compile(r"<(?:div|section|article|main|nav|header|footer|aside|form|table)\b")
_HEADING = re.compile(r"(?:^|/)h1(?:[./]|$)")
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base col embed hr input link meta param source track".split())
_PARAGRAPH = set("p h1 h2 h3 h4 h5 h6 li dt dd".split())
_LANDMARKS = set("html body main article".split())
_UNNAMED = _LANDMARKS | set("li dt dd tr td th".split())
_DIGITS = re.compile(r"\d+")
_OUTSIDE = set("nav footer aside button select menu dialog iframe object head".split())
_TELLING = r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|replies|sidebar|menu|nav|navbar|navigation|breadcrumbs?|notices?|alert|cookies?|consent|popup|modal|newsletter|subscribe|share|sharing|social|related|footer|widget|login|search)"
_OUTSIDE_NAMES = re.compile(rf"(?:^|[\s_-]){_TELLING}(?:$|[\s_-])", re.I)
#: Inside an article only a whole name tells: a `share-price` or `related-work` is part of the text.
_OUTSIDE_NAMES_INSIDE = re.compile(rf"(?:^|\s){_TELLING}(?:$|\s)", re.I)
_COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|replies)(?:$|[\s_-])", re.I)
#: The way from an article to a paragraph in it, if no container there has a name.
_PLAIN_PARAGRAPH = re.compile(r"(?:^|/)(?:article|main)(?:\.[^/]*)?(?:/[a-z0-9]+)*/(?:p|h[1-6]|li|dt|dd)$")


class Block(NamedTuple):
    """A text and its place.

    holders numbers the forms and the containers with a telling name around it, those for comments below 0.
    """

    path: str
    text: str
    outside: bool
    article: bool
    holders: tuple[int, ...]


def blocks(page: str) -> Iterator[Block | str]:
    """Texts between block-level tags with their place, and these tags, in page order."""
    open_tags: list[tuple[str, str, bool, bool, int]] = []
    text: list[str] = []
    at = 0

    def finish() -> Iterator[Block]:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            yield Block("/".join(x[1] for x in open_tags), words, any(x[2] for x in open_tags), any(x[3] for x in open_tags), tuple(x[4] for x in open_tags if x[4]))

    for mark in _MARKUP.finditer(page):
        text.append(page[at : mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            text.append(" " * (tag == "br"))
            continue
        yield from finish()
        if mark[2]:
            names = [x[0] for x in open_tags]
            if tag in names:
                del open_tags[len(names) - 1 - names[::-1].index(tag) :]
            yield f"</{tag}>"
        elif tag not in _VOID:
            if tag in _PARAGRAPH and open_tags and open_tags[-1][0] in _PARAGRAPH:
                open_tags.pop()
            names = " ".join("".join(x) for x in _NAMES.findall(mark[4]))
            inside = any(x[3] for x in open_tags)
            outside = tag in _OUTSIDE or tag == "header" and not inside
            holder = at if tag == "form" or names and tag not in _LANDMARKS and (_OUTSIDE_NAMES_INSIDE if inside else _OUTSIDE_NAMES).search(names) else 0
            label = f"{tag}.{_DIGITS.sub('0', names)}" if names and tag not in _UNNAMED else tag
            open_tags.append((tag, label, outside, tag in ("article", "main"), -holder if holder and _COMMENTS.search(names) else holder))
            yield f"<{open_tags[-1][1]}>"
    text.append(page[at:])
    yield from finish()


def article_blocks(found: list[Block]) -> list[Block]:
    """Blocks of the article: what the page marks as its article or main part, or else all that is not outside.

    Forms and containers named like menus or adverts are outside, unless they hold nearly all of the text,
    or most of it and the main heading or the only marked article. Long texts weigh more than many short ones. Comments may be
    longer than the article, so they count only where nothing else is left.
    """
    found = [x for x in found if not x.outside]
    kept = [x for x in found if not x.holders]
    marked = any(x.article for x in kept)
    if len(kept) < len(found):
        rivals = [x for x in found if x.article or not marked]
        held: Counter[int] = Counter()
        for x in rivals:
            held.update(dict.fromkeys(x.holders, len(x.text) ** 2))
        around = set() if marked else {y for x in found if x.article or _HEADING.search(x.path) for y in x.holders}
        total = sum(len(x.text) ** 2 for x in rivals)
        needed = {x for x, n in held.items() if n > total * (0.5 if x in around else 0.9)}
        kept = [x for x in found if all(y > 0 and y in needed for y in x.holders)] or [x for x in found if needed.issuperset(x.holders)]
        marked = any(x.article for x in kept)
    return [x for x in kept if x.article == marked]


def parts(stream: list[Block | str]) -> list[list[Block]]:
    """Texts of a page; those of neighbouring copies of one shape are together, short shapes first."""
    found = [(x.path, [x]) if isinstance(x, Block) else (x, []) for x in stream]
    for length in range(1, LONGEST_GROUP + 1):
        shapes = [x[0] for x in found]
        if not any(map(eq, shapes, shapes[length:])):
            continue
        out, i = [], 0
        while i < len(found):
            end, shape = i + length, shapes[i : i + length]
            if shapes[end : end + length] == shape and any(x[1] for x in found[i:end]):
                while shapes[end : end + length] == shape:
                    end += length
                out.append((("+", *shape), [y for x in found[i:end] for y in x[1]]))
                i = end
            else:
                out.append(found[i])
                i += 1
        found = out
    return [x[1] for x in found if x[1]]


def number(*names: str) -> int:
    """A 64-bit hash other than 0."""
    return int.from_bytes(hashlib.blake2b("\n".join(names).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True) or 1


def article_parts(page: str) -> tuple[str, list[tuple[int, str]]]:
    """The containers that a page is built from, and the parts of its article: (hash of place and text, text).

    Paragraphs that stand in a marked article without a named container have the hash 0: a sentence that an
    author repeats in every article is no template.
    """
    stream = list(blocks(page))
    kept = {id(x) for x in article_blocks([x for x in stream if isinstance(x, Block)])}
    out = []
    for part in parts(stream):
        own = [x for x in part if id(x) in kept]
        if own:
            text = "\n\n".join(x.text for x in own)
            out.append((0 if own[0].article and _PLAIN_PARAGRAPH.search(own[0].path) else number(own[0].path, text), text))
    return " ".join(sorted({x for x in stream if isinstance(x, str) and _CONTAINER.match(x)})), out


def templates(pages: DataFrame) -> DataFrame:
    """Hashes of the parts that belong to a template: (frame, template).

    pages has the columns host, a hash, and html. A frame stands for the pages of a host that are built from
    the same containers. A part is template if most different articles of the frame have it, or most of the host.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for host, page in zip(batch["host"].to_pylist(), batch["html"]):
                containers, found = article_parts(page.as_py())
                if found:
                    article, frame = number(*(x[1] for x in found)), number(str(host), containers)
                    rows.update((host, x, article, mark) for mark in {0, *(x[0] for x in found)} for x in (0, frame))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 4)], ["host", "frame", "article", "mark"])

    # Frame 0 is the whole host, mark 0 the article itself.
    seen = pages.mapInArrow(count, "host long, frame long, article long, mark long").distinct().groupBy("host", "frame", "mark").count()
    seen = freeze(seen.where((F.col("count") >= PAGES_THAT_AGREE) | (F.col("mark") == 0)))
    articles = seen.where("mark = 0").select("host", "frame", F.col("count").alias("articles"))
    common = seen.where("mark != 0").join(articles, ["host", "frame"]).where("2 * count > articles").groupBy("host", "frame").agg(F.collect_set("mark").alias("marks"))
    whole = common.where("frame = 0").select("host", F.col("marks").alias("host_marks"))
    none = F.array().cast("array<long>")
    both = articles.where("frame != 0").join(common, ["host", "frame"], "left").join(whole, "host", "left")
    return both.select("frame", F.array_union(F.coalesce("marks", none), F.coalesce("host_marks", none)).alias("template")).where(F.size("template") > 0)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article text of every page: (id_col, url_col, text, n_chars).

    Blocks are in page order, two line feeds apart, with single spaces inside and character references
    decoded. If a page marks its article or main part, only that counts.

    A null or empty page gives an empty text. Pages without a usable address share a host. Rows with
    repeated or null ids are read one by one. Other columns are ignored. An empty table gives an empty
    result.
    """
    host = F.xxhash64(F.coalesce(F.regexp_extract(F.lower(url_col), r"^[a-z]+://([^/?#]+)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"), host.alias("host"))
    part = pa.struct([("mark", pa.int64()), ("text", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frames, found = [], []
            for host, page in zip(batch["host"].to_pylist(), batch["html"]):
                containers, own = article_parts(page.as_py())
                frames.append(number(str(host), containers))
                found.append([{"mark": x, "text": text} for x, text in own])
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(frames, pa.int64()), pa.array(found, pa.list_(part))], ["id", "url", "frame", "parts"])

    found = rows.mapInArrow(read, f"id {rows.schema['id'].dataType.simpleString()}, url string, frame long, parts array<struct<mark: long, text: string>>")
    own = F.filter("parts", lambda x: ~F.coalesce(F.array_contains("template", x["mark"]), F.lit(False)))
    text = F.array_join(F.transform(own, lambda x: x["text"]), "\n\n")
    found = found.join(templates(rows.select("host", "html")), "frame", "left").select("id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long")).withColumnsRenamed({"id": id_col, "url": url_col})
