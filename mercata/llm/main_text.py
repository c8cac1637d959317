"""The main text of web pages, by what repeats across the pages of a site.

The pages of a host are merged into one style tree. Its nodes are the containers that lie at the same path of tags and
classes; paragraphs, headings and the like belong to the container around them. Each node keeps two distributions over the pages:
how it is presented (the elements that follow each other in it), and which texts its whole branch holds. A branch that looks alike and
says the same everywhere has low entropy in the one, high entropy of each text in the other, and little importance, and
is removed from every page as a whole.

Copies of an article say nothing about a site's layout, so pages with the same main text count once.

What an element is for may also be plain from its name, such as a menu or readers' comments, whose texts never repeat. A name
doesn't count where all of the page's articles and titles stand inside, as it then tells of the layout around them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from mercata.llm.storage import written

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>""", re.S
)
NAMES = re.compile(r"""(?i)\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
#: Elements whose content is never text of the page.
SILENT = set("script style noscript template title svg math iframe object select textarea button".split())
#: Of these, elements whose content has no tags and goes on to their own closing tag.
RAW = {"script", "style", "title", "textarea", "iframe"}
#: Elements that stand inside a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img br input".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an element of the same kind ends if they are still open.
SELF_ENDING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that hold a piece of the text around them, and are never judged by themselves.
TEXT_LEVEL = HEADINGS | SELF_ENDING | set("address blockquote caption center dir figcaption hr legend pre summary tbody tfoot thead".split())
#: Elements that may hold everything, whatever their names say.
ROOTS = {"html", "body", "main", "article"}
#: Elements that never hold main text, and those that only do if all of it is inside.
FRAME_TAGS = {"nav", "footer"}
ASIDE_TAGS = {"aside", "form", "menu", "dialog"}
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|nav|navbar|navigation"
    r"|newsletter|notices?|popup|promo|related|replies|share|sharing|sidebar|social|sponsored|subscribe|widget)(?:$|[\s_-])"
)
#: Containers nested deeper than this count as part of the one around them.
DEEPEST = 60


def code(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


@dataclass
class Element:
    """An element of a page: `node` is the place of its container in the style tree, `marks` the number of articles and titles in it."""

    tag: str
    parent: Element | None = None
    node: int = 0
    depth: int = 0
    in_main: bool = False
    frame: bool = False
    aside: bool = False
    marks: int = 0
    hidden: bool = False
    children: list[str] = field(default_factory=list)
    container: Element | None = None

    def containers(self) -> Iterator[Element]:
        """The containers around a text, from the inside out."""
        at = self.container
        while at:
            yield at
            at = at.parent.container if at.parent else None


def open_element(tag: str, attributes: str, parent: Element) -> Element:
    names = " ".join(sorted(" ".join(x or y or z for _, x, y, z in NAMES.findall(attributes)).lower().split()))
    parent.children.append(tag)
    element = Element(tag, parent, parent.node, parent.depth, parent.in_main or tag in ("article", "main"), container=parent.container)
    if tag not in TEXT_LEVEL and parent.depth < DEEPEST:
        element.node, element.depth, element.container = code(f"{parent.node}/{tag}.{re.sub('[0-9]+', '0', names)}"), parent.depth + 1, element
    element.frame = parent.frame or tag in FRAME_TAGS or (tag == "header" and not parent.in_main)
    element.aside = tag not in ROOTS and (tag in ASIDE_TAGS or bool(ASIDE_NAMES.search(names)))
    element.marks = int(tag in ("main", "article", "h1") and not element.frame)
    return element


def hide_asides(elements: list[Element]) -> None:
    """Marks the elements that tags or names tell to hold no main text. Parents come before their children."""
    for element in reversed(elements[1:]):
        element.parent.marks += element.marks
    for element in elements[1:]:
        everything = element.marks > 0 and element.marks == elements[0].marks
        element.hidden = element.parent.hidden or element.frame or (element.aside and not everything)


def read_page(html: str) -> list[tuple[Element, str]]:
    """The blocks of text of a page in order, each with the element it stands in, but for those that are hidden."""
    root = Element("")
    root.container = root
    elements, stack, text, found = [root], [root], [], []
    silent, at = None, 0
    ends: dict[str, int] = {}

    def end_of(tag: str) -> int:
        """Where the next closing tag of an element begins, or the length of the page if there is none."""
        if ends.get(tag, -1) < at:
            closing = re.compile(rf"(?i)</{tag}(?=[\s/>])").search(html, at)
            ends[tag] = closing.start() if closing else len(html)
        return ends[tag]

    def end_block() -> None:
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        if joined:
            found.append((stack[-1], joined))

    while token := TOKEN.search(html, at):
        if silent is None:
            text.append(html[at : token.start()])
        at = token.end()
        if token[2] is None:
            continue
        closing, tag = token[1], token[2].lower()
        if tag in RAW:
            # Without a closing tag the rest of the page is code, but not a title or a frame.
            if not closing and (end_of(tag) < len(html) or tag in ("script", "style")):
                at = end_of(tag)
            continue
        if silent is not None:
            silent = None if closing and tag == silent else silent
            continue
        if tag in SILENT:
            empty = tag in ("svg", "math") and token[3].endswith("/")
            silent = None if closing or empty or end_of(tag) == len(html) else tag
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        end_block()
        if tag == "head":
            # Its closing tag may be left out, and all that it may hold is silent by itself.
            continue
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
        elif tag not in VOID:
            if tag in SELF_ENDING and stack[-1].tag == tag:
                stack.pop()
            stack.append(open_element(tag, token[3], stack[-1]))
            elements.append(stack[-1])
    if silent is None:
        text.append(html[at:])
    end_block()
    hide_asides(elements)
    return [block for block in found if not block[0].hidden]


def main_code(blocks: list[tuple[Element, str]]) -> int:
    """Tells pages with different main texts apart: a code of the longest block in the container that has most text."""
    size: dict[int, int] = defaultdict(int)
    for element, text in blocks:
        size[element.node] += len(text)
    most = max(size, key=size.__getitem__, default=0)
    return code(max((text for element, text in blocks if element.node == most), key=len, default=""))


ENTRIES = pa.list_(pa.struct([("node", pa.int64()), ("style", pa.bool_()), ("value", pa.int64())]))


def tree_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page, what it adds to the nodes of its site: how it presents each, and the texts in their branches."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            hosts, mains, entries = batch["host"].slice(at, 200), [], []
            for host, html in zip(hosts.to_pylist(), batch["html"].slice(at, 200).to_pylist()):
                blocks = read_page(html or "")
                styles: dict[int, list[str]] = defaultdict(list)
                texts, seen = set(), set()
                for element, text in blocks:
                    own = None if element.tag in HEADINGS else code(text.replace(host, "") if host else text)
                    for container in element.containers():
                        if own is not None:
                            texts.add((container.node, False, own))
                        if id(container) not in seen:
                            seen.add(id(container))
                            styles[container.node] += [*container.children, "/"]
                mains.append(main_code(blocks))
                entries.append(sorted(texts | {(node, True, code(" ".join(tags))) for node, tags in styles.items()}))
            rows = [[{"node": n, "style": s, "value": v} for n, s, v in page] for page in entries]
            yield pa.RecordBatch.from_arrays([hosts, pa.array(mains, pa.int64()), pa.array(rows, ENTRIES)], ["host", "main", "entries"])


def node_importance(pages: DataFrame, decay: float = 0.9, doubt: int = 4) -> DataFrame:
    """The importance of each node (host, node), from 0 to 1, given the entries of pages with different main texts.

    Presentation counts by the entropy of its distribution, and the more, the more ways of it there are. A text counts by how
    few pages have it. `doubt` is added to the number of pages, so that a text has to repeat on a few of them before it says much.
    """
    counts = pages.select("host", F.inline("entries")).groupBy("host", "node", "style", "value").agg(F.count("*").alias("n"))
    of_styles, of_texts = F.when(F.col("style"), F.col("n")), F.when(~F.col("style"), F.col("n"))
    nodes = counts.groupBy("host", "node").agg(
        F.sum(of_styles).alias("pages"), F.count(of_styles).alias("styles"), F.sum(of_styles * F.log(of_styles)).alias("evenness"), F.avg(F.log(of_texts)).alias("spread")
    )
    presentation = F.when(F.col("pages") > 1, 1 - F.col("evenness") / (F.col("pages") * F.log("pages"))).otherwise(1.0)
    content = 1 - F.col("spread") / F.log(F.col("pages") + doubt)
    fade = F.pow(F.lit(decay), F.col("styles"))
    return nodes.select("host", "node", ((1 - fade) * presentation + fade * content).alias("importance"))


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The main text of each page (page_id, url, html), one row each with its length in characters.

    Branches whose importance for their site is below `threshold` go, except for articles and what holds the whole page. Headings are not judged, but go with the branch they stand in.
    Character references are decoded, white space within a block becomes one space, and two line feeds part blocks. Null or empty html gives an empty text,
    and an empty table no rows. Pages without a url or host count as one host. Repeated rows are answered each, other columns are not read, and very long pages are read whole.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), "html")
    entries = rows.select("host", "html").mapInArrow(tree_entries, "host string, main long, entries array<struct<node: long, style: boolean, value: long>>")
    different = entries.groupBy("host", "main").agg(F.min("entries").alias("entries"))
    # As a stored table its size is known, so pages are not shuffled by host unless it is too large to be sent to all executors.
    noise = written(node_importance(different).filter(F.col("importance") < threshold).groupBy("host").agg(F.collect_set("node").alias("noise")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, noise in zip(batch["html"], batch["noise"]):
                low = set(noise.as_py() or ())
                texts.append("\n\n".join(
                    text for element, text in read_page(html.as_py() or "")
                    if not low or not any(x.node in low and x.parent and x.tag not in ROOTS for x in element.containers())
                ))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    dealt = rows.join(noise, "host", "left").select("page_id", "url", "html", "noise")
    return dealt.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a folder that holds `pages`."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
