"""Main-text extraction from web pages by inferred host wrappers.

Each page is read as blocks of text along the path of elements from the root.
What lies beside the article (menus, comments, adverts) is told from the page
itself.  The other blocks of a host's pages are aligned into one union-free
regular expression, a row per element path: an element missing from some pages
is optional (``?``), one that occurs again in a page is repeated (``+``), and
text that differs between pages fills a slot.  Text that stays the same is
fixed, and its place in the expression decides what it is: a fixed text that
leads to a slot of its own group is a label, such as a heading, and stays; any
other is template.  Slots that hold links are no article text.

The alignment is a Spark aggregation over (host, path), and what it finds is
joined back to the pages that have the path, so no task holds a whole host.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tripmart.llm.columns import free_names
from tripmart.llm.ragged import text_slices
from tripmart.llm.urlfilter import url_host
from tripmart.session import fresh_location

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|template|noscript|textarea|select|svg|math|iframe|object)\b(?:[^>"']|"[^"]*"|'[^']*')*>
        .*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*'|["'])*?)>
    |<[!?/][^>]*>
    |(?P<text>[^<]+|<)""", re.S | re.I | re.X)
_NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: A new one of these ends an open one that was not closed.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
CONTENT = {"article", "main"}
NOT_CONTENT = {"head", "title", "nav", "header", "footer", "aside", "form", "button", "menu", "dialog"}
#: Never beside the article, whatever their names say about the page's layout.
FRAMES = {"html", "body", "main", "article"}
#: Class, id and role names of these words mark parts beside the article.
SIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
              "comment", "comments", "cookie", "cookies", "consent", "disclaimer", "footer", "form", "header", "login",
              "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup",
              "promo", "related", "reply", "replies", "respond", "search", "share", "sharing", "sidebar", "signup",
              "social", "sponsor", "sponsored", "subscribe", "widget"}
#: Elements of these tags hold no article, even on a page that has no text outside marked elements.
NEVER_AROUND = {"nav", "footer", "aside", "menu", "dialog", "button"}
#: A text directly in one of these belongs to the group around it; in others it is a group of its own.
PARTS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "blockquote", "figcaption", "pre"}
#: Words that may stand beside SIDE_WORDS in such a name: "site-footer" is a footer, "has-footer" is not.
PLACE_WORDS = {"area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "global", "inner",
               "item", "items", "left", "links", "list", "main", "outer", "post", "posts", "primary", "right",
               "secondary", "section", "site", "slot", "text", "top", "unit", "wrap", "wrapper"}


class Element(NamedTuple):
    """An open element; ``number`` counts the page's elements, ``side`` names why it may be beside the article."""

    name: str
    label: str
    number: int
    side: frozenset[str]


def side_words(name: str, naming: str) -> frozenset[str]:
    """What marks an element of this tag and these class, id and role names as beside the article."""
    found = {name} & NOT_CONTENT
    for words in (set(re.findall(r"[a-z]{2,}", n)) for n in naming.split()):
        if words <= SIDE_WORDS | PLACE_WORDS:
            found |= words & SIDE_WORDS
    return frozenset(found)


def text_blocks(page: str) -> Iterator[tuple[list[Element], str, int]]:
    """``(open elements, text, linked characters)`` of each block of text in page order.

    An element's label is its tag with its class, id and role words.  Inline
    elements do not part a block; line breaks and block elements do.  A header
    inside an article is the article's own.
    """
    path: list[Element] = []
    words: list[str] = []
    linked, links = 0, 0

    def block() -> Iterator[tuple[str, str, int]]:
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            yield path[:], text, linked

    for number, token in enumerate(_TOKEN.finditer(page)):
        name = (token["name"] or "").lower()
        if token["text"]:
            words.append(token["text"])
            linked += len(token["text"]) if links > 0 else 0
        elif name in INLINE:
            links += (-1 if token["close"] else 1) if name == "a" else 0
        elif name:
            yield from block()
            words, linked = [], 0
            if token["close"]:
                at = next((i for i in range(len(path) - 1, -1, -1) if path[i].name == name), None)
                path = path if at is None else path[:at]
            elif name not in VOID:
                if name in SELF_CLOSING and path and path[-1].name == name:
                    path.pop()
                naming = " ".join(a or b or c for a, b, c in _NAMING.findall(token["attrs"])).lower()
                marks = sorted(set(re.findall(r"[a-z]+", naming)))
                frame = name in FRAMES and not (name == "article" and any(e.name == name for e in path))
                side = frozenset() if frame else side_words(name, naming)
                if any(e.name in CONTENT for e in path):
                    side -= {"header"}
                path.append(Element(name, ".".join([name, *marks]), number, side))
    yield from block()


def main_blocks(page: str) -> list[tuple[str, str, int, bool]]:
    """``(path, text, linked characters, in an article element)`` of the blocks that may be article text.

    Parts beside the article are left out, however long they are.  A marked
    element is only taken for a frame around the article if an article element
    or a form's main heading is inside it, or if the page has no other text.
    Where article elements hold text, only that text counts.
    """
    blocks = [(path, text, linked, {e.number for e in path if e.side}) for path, text, linked in text_blocks(page)
              if not any(e.name == "head" for e in path)]
    around: set[int] = set()
    for path, *_ in blocks:
        inner = [i for i, e in enumerate(path) if e.name in CONTENT and not e.side]
        around |= {e.number for e in path[:inner[0] if inner else 0]}
        if path and path[-1].name == "h1":
            around |= {e.number for e in path if e.side == {"form"}}
    while blocks and not any(marked <= around for *_, marked in blocks):
        size: Counter[tuple[bool, int]] = Counter()
        for path, text, linked, _ in blocks:
            outermost = next(e for e in path if e.side and e.number not in around)
            size[outermost.name not in NEVER_AROUND, outermost.number] += max(len(text) - linked, 0)
        possible = {number: length for (may_be, number), length in size.items() if may_be}
        if not possible:
            break
        around.add(max(possible, key=possible.get))
    kept = [("/".join(e.label for e in path), text, linked, any(e.name in CONTENT for e in path))
            for path, text, linked, marked in blocks if marked <= around]
    return [b for b in kept if b[3]] or kept


def _main_blocks(page: Column) -> Column:
    """:func:`main_blocks` of a column; NULL has none."""
    kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string()), ("linked", pa.int64()),
                               ("article", pa.bool_())]))

    @arrow_udf("array<struct<path: string, text: string, linked: bigint, article: boolean>>")
    def blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.chunked_array([pa.array([[dict(zip(("path", "text", "linked", "article"), b))
                                               for b in main_blocks(source.as_py())] for source in part], kind)
                                    for part in text_slices(pages)], kind).combine_chunks()

    return blocks(page)


def page_slots(pages: DataFrame, host_col: str = "host", html_col: str = "html") -> DataFrame:
    """One row for each block of possible article text, without the text; a page without any has one of NULLs.

    Columns: the ``host``, the ``page`` (a digest of its source), where the
    block stands in it (``at``, from 0), its ``path``, a hash of its ``text``,
    its ``chars`` and ``linked`` characters and whether it is in an ``article``.
    """
    found = pages.select(F.col(host_col).alias("host"), F.md5(F.coalesce(html_col, F.lit(""))).alias("page"),
                         F.transform(_main_blocks(F.col(html_col)), lambda b: F.struct(
                             b["path"].alias("path"), F.xxhash64(b["text"]).alias("text"),
                             F.length(b["text"]).alias("chars"), b["linked"].alias("linked"),
                             b["article"].alias("article"))).alias("blocks"))
    return found.select("host", "page", F.posexplode_outer("blocks").alias("at", "block")).select(
        "host", "page", "at", "block.*")


def align(slots: DataFrame) -> DataFrame:
    """One row for each path of each host's wrapper, from :func:`page_slots`.

    Columns: the host, the ``path``, its ``pattern`` in the host's expression, whether it is ``optional`` (missing from
    some pages) and ``repeated`` (more than once in some), on how many different
    ``pages`` it is, whether it is in an ``article``, and how many ``chars`` and
    ``linked`` characters it holds over all pages.
    """
    in_page = slots.groupBy("host", "path", "page").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.sum("chars").alias("chars"),
        F.sum("linked").alias("linked"), F.max("article").alias("article"))
    aligned = in_page.where("path IS NOT NULL").groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("pages"), F.max(F.col("last") > F.col("first")).alias("repeated"),
        F.sum("chars").alias("chars"), F.sum("linked").alias("linked"), F.max("article").alias("article"))
    whole = slots.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    optional = F.col("pages") < F.col("host_pages")
    often = (F.when(optional & F.col("repeated"), "*").when(F.col("repeated"), "+").when(optional, "?").otherwise(""))
    return aligned.join(whole.withColumnRenamed("host", "_of"), F.col("host").eqNullSafe(F.col("_of"))).select(
        "host", "path", F.concat(F.lit("("), "path", F.lit(" #text)"), often).alias("pattern"),
        optional.alias("optional"), "repeated", "pages", "article", "chars", "linked")


def infer_wrappers(pages: DataFrame, host_col: str = "host", html_col: str = "html") -> DataFrame:
    """The wrapper of each host, as :func:`align` describes it."""
    return align(page_slots(pages, host_col, html_col))


def link_slots(wrappers: DataFrame) -> DataFrame:
    """``(host, path)`` of the slots outside article elements that hold mostly links.

    A heading that a page has once is its title, also where it links to the page.
    """
    title = F.col("path").rlike(r"(^|/)h[1-6][^/]*$") & ~F.col("repeated")
    return wrappers.where(~F.col("article") & (F.col("linked") * 2 >= F.col("chars")) & ~title).select("host", "path")


def fixed_texts(slots: DataFrame) -> DataFrame:
    """``(host, path, text)`` of the texts that a host's pages share instead of filling in their own.

    Only pages that have the path are compared, so an optional part can be
    fixed too: the text must be on most of them, and on more than one.  Pages
    that begin alike are copies of one article and count once.
    """
    begins = slots.where("at = 0").select("host", "page", F.col("text").alias("article_id"))
    articles = slots.where("path IS NOT NULL").join(begins, ["host", "page"])
    shared = articles.groupBy("host", "path", "text").agg(F.count_distinct("article_id").alias("same"))
    compared = articles.groupBy("host", "path").agg(F.count_distinct("article_id").alias("articles"))
    return (shared.where("same > 1").join(compared, ["host", "path"])
            .where(F.col("same") * 2 > F.col("articles")).select("host", "path", "text"))


def group_of(path: Column) -> Column:
    """The path of the group that a text at ``path`` belongs to."""
    own = F.regexp_extract(path, r"([^/.]*)[^/]*$", 1)
    return F.when(own.isin(*sorted(PARTS)), F.regexp_replace(path, r"/?[^/]*$", "")).otherwise(path)


def _template_places(blocks: Column, fixed: Column, links: Column) -> Column:
    """Places of the fixed texts that lead to no slot of their own group."""

    def is_template(at: Column) -> Column:
        places = F.sequence(at, F.size(blocks) - 1)
        slot = F.get(F.filter(places, lambda i: ~F.array_contains(fixed, i)), F.lit(0))
        path = F.get(blocks, slot)["path"]
        leads = path.startswith(group_of(F.get(blocks, at)["path"])) & ~F.array_contains(links, slot)
        return ~F.coalesce(leads, F.lit(False))

    return F.filter(fixed, is_template)


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``; an existing column of that name is replaced.

    Blocks are joined by one space in page order, and white space inside a
    block becomes one space.  Template text that a host repeats from page to
    page is left out; labels of article text stay.  NULL and empty pages give
    an empty text.  Pages without a usable URL are treated as those of one
    nameless host.
    """
    def stored(found: DataFrame, name: str) -> DataFrame:
        # Its real size then decides whether it is sent to all tasks or joined by key.
        path = fresh_location(pages.sparkSession, name)
        found.write.parquet(path)
        return pages.sparkSession.read.parquet(path)

    host, page, blocks, of_links, of_fixed, out = free_names(
        pages, "page_host", "page_digest", "page_blocks", "link_places", "fixed_places", "left_out")
    hosted = pages.withColumn(host, F.coalesce(url_host(F.col(url_col)), F.lit("")))
    slots = stored(page_slots(hosted, host, html_col), "page-slots")
    links = stored(link_slots(align(slots)), "link-slots")
    fixed = stored(fixed_texts(slots), "fixed-texts")
    linking = slots.join(links, ["host", "path"], "left_semi").select("host", "page", "at", F.lit(True).alias("link"))
    fixing = slots.join(fixed, ["host", "path", "text"], "left_semi").select("host", "page", "at", F.lit(False))
    marked = stored(linking.union(fixing).groupBy(F.col("host").alias(host), F.col("page").alias(page))
                    .agg(F.collect_set(F.when(F.col("link"), F.col("at"))).alias(of_links),
                         F.collect_set(F.when(~F.col("link"), F.col("at"))).alias(of_fixed)), "marked-blocks")
    # Only the texts and paths of the blocks go through the join, not the pages' sources.
    cut = hosted.withColumns({page: F.md5(F.coalesce(html_col, F.lit(""))),
                              blocks: F.transform(_main_blocks(F.col(html_col)), lambda b: F.struct(
                                  b["path"].alias("path"), b["text"].alias("text")))})
    left_out = F.array_union(of_links, _template_places(F.col(blocks), F.col(of_fixed), F.col(of_links)))
    kept = F.filter(blocks, lambda _, i: ~F.coalesce(F.array_contains(out, i), F.lit(False)))
    return (cut.join(marked, [host, page], "left").withColumn(out, left_out)
            .withColumn(text_col, F.array_join(F.transform(kept, lambda b: b["text"]), " "))
            .drop(host, page, blocks, of_links, of_fixed, out))
