"""Extract the main text of web pages with a style tree of each site.

The pages of a host are merged into one tree, whose nodes are elements named
by a hash of their path of tags and classes. Two entropies tell how important a node is:

* Presentation: a node whose children are laid out in many ways carries
  content; one that looks the same on every page is part of the template.
* Content: text that recurs at the same node of many pages is not what the
  reader came for.

Branches of low importance are removed from each page. Elements that say what
they are (``nav``, ``footer``, ``class="comments"``) need no statistics: these
always go, also where a site fills them anew on every page. If a page marks
its article, only that is kept, and its own paragraphs and headings are never
judged by how often they recur, so that reposted articles stay whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape
from itertools import islice
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .storage import saved

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-z][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th figcaption".split())
BLOCKS = TEXT_BLOCKS | set("html body address article aside div dl fieldset figure footer form header hr main nav ol section table tbody thead tr ul details summary".split())
ARTICLE = {"article", "main"}
#: A text counts for its element and the nearest elements around it, up to this many in all.
REACH = 64
#: Elements, and parts of class, id or role names, that are never the main text.
BOILERPLATE_TAGS = set("head nav footer aside form button select dialog menu header".split())
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disclaimer footer form login masthead menu modal nav navbar navigation newsletter notice notices pagination pager popup promo promoted "
    "related reply replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)


@dataclass(slots=True)
class Element:
    tag: str
    node: bytes  # a hash of the tags and names from the page's root down to here
    parent: Element | None
    dropped: bool
    article: bool  # within the page's marked article
    own: bool  # a text block that belongs to the article itself
    children: list[str]
    unimportant: bool = False

    def outward(self) -> Iterator[Element]:
        """This element and those around it, without the page's root."""
        e = self
        while e.parent is not None:
            yield e
            e = e.parent


def _open(parent: Element, tag: str, attributes: str) -> Element:
    names = [next(filter(None, m), "") for m in NAMES.findall(attributes)] if attributes else []
    parts = {p.lower() for name in names for p in PART.findall(name)}
    article = parent.article or tag in ARTICLE or "main" in parts and tag == "div"
    boilerplate = (tag in BOILERPLATE_TAGS and not (tag == "header" and parent.article)) or (tag not in ARTICLE | {"html", "body"} and bool(parts & BOILERPLATE_NAMES))
    label = ".".join([tag, *sorted(parts)])
    parent.children.append(label)
    own = parent.own and tag not in ("div", "section", "span", "a") or tag in ARTICLE
    return Element(tag, hash_of(f"{parent.node.hex()}/{label}"), parent, parent.dropped or boilerplate, article, own, [])


def read_page(html: str) -> tuple[list[tuple[Element, str]], list[Element]]:
    """The text blocks of a page that no label rules out, each with its element, and all such elements."""
    root = Element("", b"", None, False, False, False, [])
    stack, blocks, elements, text = [root], [], [], []

    def end_block() -> None:
        if text:
            words = " ".join(unescape("".join(text)).split())
            if words:
                owner = next((e for e in reversed(stack) if e.tag in BLOCKS), root)
                blocks.append((owner, words))
            text.clear()

    def close(at: int) -> None:
        if any(e.tag in BLOCKS for e in stack[at:]):
            end_block()
        del stack[at:]

    last = 0
    for token in TOKEN.finditer(html):
        if token.start() > last and not stack[-1].dropped:
            text.append(html[last : token.start()])
        last = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if token[2]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if at:
                close(at)
            continue
        if tag in BLOCKS:
            end_block()
            # A block ends an open paragraph, and an item the item before it.
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == "p" or stack[i].tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th"):
                    close(i)
                    break
                if stack[i].tag in BLOCKS:
                    break
        elif tag == "br":
            text.append(" ")
        if tag not in VOID:
            stack.append(_open(stack[-1], tag, token[4]))
            if not stack[-1].dropped:
                elements.append(stack[-1])
    if not stack[-1].dropped:
        text.append(html[last:])
    end_block()
    return blocks, elements


def main_text(html: str | None, unimportant: set[bytes]) -> str:
    """The page's blocks, one a line, without the site's unimportant branches."""
    blocks, elements = read_page(html or "")
    marked = any(e.article for e in elements)
    for e in elements:  # an element comes after the one around it
        e.unimportant = e.parent.unimportant or e.node in unimportant
    return "\n".join(text for e, text in blocks if (e.article or not marked) and (e.own or not e.unimportant))


def unimportant_branches(pages: DataFrame, limit: float = 0.3, layout_weight: float = 0.1, least_pages: int = 5) -> DataFrame:
    """(host, nodes) of the nodes of each host's style tree whose importance is below ``limit``.

    ``pages`` has host and html. Nodes on fewer than ``least_pages`` pages are
    not judged. Only counts are shuffled, and a host's are spread over all
    tasks by what they count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                blocks, elements = read_page(html)
                found = {(e.node, "layout", hash_of(" ".join(e.children))) for e in elements if not e.own}
                for e, text in blocks:
                    if not e.own:
                        value = hash_of(text)
                        found |= {(around.node, "text", value) for around in islice(e.outward(), REACH)}
                counts.update((host, *key) for key in found)
            columns = [*zip(*((*key, n) for key, n in counts.items()))] or [()] * 5
            types = (pa.string(), pa.binary(), pa.string(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["host", "node", "kind", "value", "n"])

    values = pages.where("host IS NOT NULL AND html IS NOT NULL").mapInArrow(count, "host string, node binary, kind string, value binary, n long")
    values = values.groupBy("host", "node", "kind", "value").agg(F.sum("n").alias("n"))
    layout, text = F.col("kind") == "layout", F.col("kind") == "text"
    nodes = values.groupBy("host", "node").agg(
        F.sum(F.when(layout, F.col("n"))).alias("pages"),
        F.sum(F.when(layout, F.col("n") * F.log("n"))).alias("layouts"),
        (F.sum(F.when(text, F.col("n") * F.log("n"))) / F.sum(F.when(text, F.col("n")))).alias("recurring"),
    )
    # Entropies to the base of the number of pages: 0 if all pages agree, 1 if no two do.
    pages_log = F.log("pages")
    by_layout = (pages_log - F.col("layouts") / F.col("pages")) / pages_log
    by_text = F.greatest(F.lit(0.0), 1 - F.col("recurring") / pages_log)
    importance = layout_weight * by_layout + (1 - layout_weight) * by_text
    return nodes.where((F.col("pages") >= least_pages) & (importance < limit)).groupBy("host").agg(F.collect_list("node").alias("nodes"))


def hash_of(value: str) -> bytes:
    return blake2b(value.encode("utf-8", "replace"), digest_size=12).digest()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    ``pages`` needs page_id, url and html; other columns are ignored. Blocks
    stand in page order, one a line, with white space inside them turned into
    single spaces. A null or empty page has an empty text. A page without a
    host is judged by its labels alone. Repeated rows are extracted one by one.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    branches = saved(unimportant_branches(pages.select("host", "html")), "site-branches")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(html, set(nodes or ())) for html, nodes in zip(batch["html"].to_pylist(), batch["nodes"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.join(branches, "host", "left").select("page_id", "url", "html", "nodes").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
