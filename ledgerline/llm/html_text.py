"""Main text of web pages, with each site's template removed.

Elements that say what they are (menus, footers, forms, adverts by their class) are left out at once. What
else belongs to a site's template shows by recurring: every element is hashed with all that it holds, and
elements found in most of a host's different articles are deleted there. An article that a host shows at
many addresses counts once, and so do its edited copies, so what copies of an article share is no template.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerline.llm.arrow import utf8, with_columns
from ledgerline.llm.near_dedup import near_duplicates
from ledgerline.llm.storage import saved

# An element is a template's if it is in at least this many different articles of a host, and this share of them.
MIN_ARTICLES = 10
MIN_SHARE = 0.5

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+|[^>]*)>|<[!?/][^>]*>|<[a-zA-Z/!?][^>]*\Z",
    re.DOTALL,
)
NAMED = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
# Names in an element's class, id or role that mark what isn't part of the article, whole or between hyphens.
NOT_ARTICLE = re.compile(
    r"(?:[a-z0-9]+[-_]+)*(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|dialog"
    r"|newsletter|subscribe|subscription|sidebar|side[-_]bar|complementary|menu|nav|navbar|navigation|breadcrumbs?|footer"
    r"|contentinfo|site[-_]header|page[-_]header|masthead|comments?|disqus|replies|respond|related|share|sharing|social|widget|search)(?:[-_]+[a-z0-9]+)*",
    re.IGNORECASE,
)
# Names like these say what a page has or is about, not what the element is.
ABOUT = re.compile(r"(?:\w+[-_])*?(?:no|with|without|has)[-_]|(?:is|tag|category|topic|type|format|layout)[-_]", re.IGNORECASE)
LEFT_OUT = frozenset("nav header footer aside form noscript template iframe object svg canvas button select dialog menu head audio video".split())
RAW = frozenset("script style title textarea xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
MAIN = ("article", "main")
# An article within an element that is left out for its name: the page's article if there is no other.
HELD = "held"


class Element:
    __slots__ = ("tag", "start", "hidden", "main", "first_block")

    def __init__(self, tag: str, start: int, hidden: str, main: str, first_block: int):
        self.tag, self.start, self.hidden, self.main, self.first_block = tag, start, hidden, main, first_block


def _named(rest: str) -> bool:
    """Whether an element's attributes name a part of the page that isn't the article."""
    names = (name for m in NAMED.finditer(rest) for name in m[1].strip("\"'").split())
    return any(NOT_ARTICLE.fullmatch(name) and not ABOUT.match(name) for name in names)


def _hidden(tag: str, rest: str, within: Element) -> str:
    """Why an element is left out: its own or an outer element's kind, or nothing."""
    if within.hidden and not (tag in MAIN and not within.main and within.hidden in ("form", "named")):
        return within.hidden
    if tag in LEFT_OUT and not (tag == "header" and within.main):
        return tag
    if "=" in rest and tag not in ("html", "body") and _named(rest):
        return "named"
    return ""


def parse(html: str) -> tuple[list[tuple[str, str]], list[tuple[int, int, int]]]:
    """The text blocks of a page, each with the kind of main element around it, and its closed elements.

    An element is given by the hash of its source and the range of blocks that it holds.
    """
    blocks: list[tuple[str, str]] = []
    elements: list[tuple[int, int, int]] = []
    stack = [Element("", 0, "", "", 0)]
    pending: list[str] = []

    def flush() -> None:
        if pending:
            text = " ".join("".join(pending).split())
            if text:
                blocks.append((text, stack[-1].main))
            pending.clear()

    def close(depth: int, end: int) -> None:
        while len(stack) > depth:
            done = stack.pop()
            if done.first_block < len(blocks) and done.tag not in MAIN and done.tag not in ("html", "body"):
                elements.append((xxh3_64_intdigest(html[done.start : end]) >> 1, done.first_block, len(blocks)))

    at = 0
    while True:
        token = TOKEN.search(html, at)
        text = html[at : token.start() if token else len(html)]
        if text and not stack[-1].hidden:
            pending.append(unescape(text) if "&" in text else text)
        if not token:
            break
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag in RAW and not token["close"]:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br":
            pending.append(" ")
        if tag not in INLINE and (tag not in VOID or tag == "hr"):
            flush()
        if tag in VOID:
            continue
        if token["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                close(depth, at)
            continue
        if stack[-1].tag == "p" and tag not in INLINE:
            close(len(stack) - 1, token.start())
        outer = stack[-1]
        hidden = _hidden(tag, token["rest"], outer)
        if tag not in INLINE or hidden:
            main = outer.main if tag not in MAIN else HELD if outer.hidden == "named" or outer.main == HELD else tag
            stack.append(Element(tag, token.start(), hidden, main, len(blocks)))
    flush()
    close(1, len(html))
    return blocks, elements


def main_blocks(html: str, template: frozenset[int] = frozenset()) -> tuple[list[str], list[int]]:
    """The blocks of the page's articles, else of its main element, else of all; and the hashes of their elements.

    Blocks in elements whose hash is in ``template`` are left out.
    """
    blocks, elements = parse(html)
    kinds = {kind for _, kind in blocks}
    wanted = next((kind for kind in (*MAIN, HELD) if kind in kinds), "")
    kept = [not wanted or kind == wanted for _, kind in blocks]
    hashes = {code for code, first, _ in elements if kept[first]}
    for code, first, last in elements:
        if code in template:
            kept[first:last] = [False] * (last - first)
    return [text for (text, _), keep in zip(blocks, kept, strict=True) if keep], list(hashes)


def with_host(pages: DataFrame) -> DataFrame:
    """``pages`` plus ``_host``, the lower-case host of ``url``; null without a valid one."""
    return pages.withColumn("_host", F.lower(F.try_parse_url("url", F.lit("HOST"))))


def templates(pages: DataFrame, min_articles: int = MIN_ARTICLES, min_share: float = MIN_SHARE) -> DataFrame:
    """``_host`` and ``_template``, the hashes of the elements that belong to its template; hosts with none are left out.

    Articles count once with their edited copies, if any of their elements is in ``min_articles`` articles or more.
    A host's list is at most ``1 / min_share`` times as long as the mean number of elements on its pages.
    """

    def parsed(some: DataFrame, with_text: bool) -> DataFrame:
        """A row for each different article of a host: its elements or its text."""

        def compute(batch: pa.RecordBatch):
            for html in utf8(batch.column("html")):
                blocks, hashes = main_blocks((html or b"").decode("utf-8", "replace"))
                text = "\n".join(blocks).encode("utf-8", "replace")
                yield xxh3_64_intdigest(text) >> 1, text.decode() if with_text else hashes

        what = "text string" if with_text else "elements array<bigint>"
        return with_columns(some.select("_host", "html"), f"article bigint, {what}", compute, drop=("html",))

    pages = with_host(pages)
    found = parsed(pages, with_text=False).filter("size(elements) > 0")
    articles = saved(found.groupBy("_host", "article").agg(F.first("elements").alias("elements")), "articles")
    single = articles.select("_host", "article", F.explode("elements").alias("element"))
    often = single.groupBy("_host", "element").agg(F.count(F.lit(1)).alias("times")).filter(F.col("times") >= min_articles)
    # Copies matter only where an element recurs. Only the texts of these articles are compared.
    doubtful = saved(single.join(saved(often, "often"), ["_host", "element"]).select("_host", "article").distinct(), "doubtful")
    texts = parsed(pages.join(doubtful.select("_host").distinct(), "_host", "left_semi"), with_text=True)
    texts = texts.join(doubtful.select("article").distinct(), "article", "left_semi").select(F.col("article").alias("doc_id"), "text")
    groups = near_duplicates(saved(texts.dropDuplicates(["doc_id"]), "texts"))
    groups = saved(groups.select(F.col("doc_id").alias("article"), F.col("component_id").alias("group")), "groups")
    articles = saved(articles.join(groups, "article", "left").withColumn("group", F.coalesce("group", "article")), "articles")
    sizes = articles.groupBy("_host").agg(F.countDistinct("group").alias("articles")).filter(F.col("articles") >= min_articles)
    recurring = (
        articles.select("_host", "group", F.explode("elements").alias("element"))
        .distinct()
        .groupBy("_host", "element")
        .agg(F.count(F.lit(1)).alias("times"))
        .filter(F.col("times") >= min_articles)
    )
    return (
        recurring.join(sizes, "_host")
        .filter(F.col("times") >= min_share * F.col("articles"))
        .groupBy("_host")
        .agg(F.collect_list("element").alias("_template"))
    )


def extracted(pages: DataFrame) -> DataFrame:
    """``pages`` without ``html``, plus ``text``, its main text, and ``n_chars``, the text's length.

    A block of the page is a line of the text, with its white space folded. A null or empty page, and one
    without an article's text, gives an empty text. Pages without a valid address have no template.
    """

    def compute(batch: pa.RecordBatch):
        for html, template in zip(utf8(batch.column("html")), batch.column("_template").to_pylist(), strict=True):
            text = "\n".join(main_blocks((html or b"").decode("utf-8", "replace"), frozenset(template or ()))[0])
            yield text, len(text)

    # Written first: Spark then knows the table's size, and sends it to every executor only if it is small.
    found = saved(templates(pages), "templates")
    return with_columns(with_host(pages).join(found, "_host", "left"), "text string, n_chars bigint", compute, drop=("html", "_host", "_template"))
