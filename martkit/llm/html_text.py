"""Main text of web pages, found by the template that the pages of a host share.

Tokens of a page are its tags and its blocks of text. Across the pages of one host, tokens with
the same occurrence vector (as often on the same pages) form an equivalence class. Elements that
occur once on each page nest into the host's template; the text between their tags fills its
slots. The article is in the innermost element that still holds most of the host's text and its
headlines, whatever its name. A block of text in one class with the tag before it and other tags,
over several different articles, belongs to the template too, like a notice or a slogan.

Menus, forms, scripts and elements whose class names an advert or comments are no article text
anywhere. Only on hosts with too few pages for a template does an ``article`` or ``main`` element
mark the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import read_table, staged, text_slices
from martkit.llm.url_filter import host_and_path

#: Comments, elements whose content is no markup, tags, and text. What is never closed runs to the end of the page.
PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|select)\b.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^'\">]++)*+)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that hold other blocks; only these are followed from start to end tag.
HOLDERS = frozenset("html head body title nav header footer aside form button dialog article main section div ul ol dl table figure".split())
#: Tags between which text runs on; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
SIDE_ELEMENTS = frozenset("head title nav header footer aside form button dialog".split())
#: Classes, ids or roles that name an element beside the article.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs header footer sidebar"
    " widget comment comments respond reply notice cookie cookies consent alert popup modal newsletter subscribe signup login share social related".split()
)
#: The start and end tags of two elements: more than the one that holds a block.
LEAST_TAGS = 4
#: Keys over which the pages of each host are spread when they meet the host's template.
HOST_SPREAD = 64
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)


@dataclass
class Element:
    """An element that may hold the article: its start tag, its blocks (from ``first`` up to ``end``) and their letters outside links."""

    tag: str
    name: str
    depth: int
    beside: bool
    main: bool
    first: int
    end: int = 0
    letters: int = 0
    titled: bool = False


class Page:
    """The blocks of a page in order, its tags with their numbers, and its elements."""

    def __init__(self, source: str) -> None:
        self.blocks: list[tuple[str, str]] = []  # text, tag before it
        self.in_main: list[bool] = []
        self.linked: list[bool] = []
        self.tags: Counter = Counter()
        self.elements: list[Element] = []
        self.open: list[Element] = []
        self.pending: list[str] = []
        self.free = self.links = 0  # letters of the pending block outside links, links that are open
        self.tag, self.in_headline = "", False
        for match in PIECES.finditer(source):
            if match[5]:
                if not (self.open and self.open[-1].beside):
                    self.pending.append(match[5])
                    self.free += 0 if self.links else len(match[5].strip())
            elif match[3]:
                self.read_tag(match[3].lower(), bool(match[2]), match[4])
        self.close_block()
        self.close_elements(0)

    def read_tag(self, name: str, is_end: bool, rest: str) -> None:
        if name == "a":
            self.links = 0 if is_end else 1
        if name in INLINE:
            if name == "br":
                self.pending.append(" ")
            return
        self.close_block()
        names = " ".join(found.strip("\"'") for found in NAMES.findall(rest)) if rest else ""
        self.tag = f"{'/' * is_end}{name} {names}"
        self.tags[self.tag] += 1
        self.in_headline = name == "h1" and not is_end
        if name not in HOLDERS or rest.endswith("/"):
            return
        if is_end:
            # an end tag also closes what was left open inside
            found = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i].name == name), None)
            if found is not None:
                self.close_elements(found)
            return
        above = self.open[-1] if self.open else None
        named = name not in ("html", "body", "article", "main") and not SIDE_WORDS.isdisjoint(names.lower().split())
        beside = name in SIDE_ELEMENTS or named or bool(above and above.beside)
        main = name in ("article", "main") or bool(above and above.main)
        self.open.append(Element(self.tag, name, len(self.open), beside, main, len(self.blocks)))

    def close_block(self) -> None:
        if self.pending and (text := " ".join(html.unescape("".join(self.pending)).split())):
            self.blocks.append((text, self.tag))
            self.in_main.append(bool(self.open and self.open[-1].main))
            self.linked.append(not self.free)
            if self.open:
                self.open[-1].letters += self.free
                self.open[-1].titled |= self.in_headline
        self.pending.clear()
        self.free = 0

    def close_elements(self, left: int) -> None:
        while len(self.open) > left:
            element = self.open.pop()
            element.end = len(self.blocks)
            if self.open:
                self.open[-1].letters += element.letters
                self.open[-1].titled |= element.titled
            if not element.beside:
                self.elements.append(element)

    def likely(self) -> list[bool]:
        """Without a template: the blocks in an article or main element, else all that are no mere links."""
        return self.in_main if any(self.in_main) else [not linked for linked in self.linked]


def parsed_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, host (by hash), blocks, elements that the page has once, and tokens.

    Tokens are the page's blocks and tags by hash, each with its count. A block's token has the tag
    before it as ``frame`` and a hash of all the page's blocks as ``article``; the token of an element
    that occurs once has the letters in it, whether a headline is among them, and its depth.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_slices(batch, "html")):
            found: list[tuple[list, list, list]] = []
            for source in part.column("html").to_pylist():
                page = Page(source or "")
                article = hash_text("\n".join(text for text, _ in page.blocks))
                once = {e.tag: e for e in page.elements if page.tags[e.tag] == 1}
                hashes = [hash_text(f"{tag}\n{text}") for text, tag in page.blocks]
                blocks = [{"text": text, "token": token, "likely": ok} for (text, _), token, ok in zip(page.blocks, hashes, page.likely(), strict=True)]
                frames = {token: hash_text(tag) for token, (_, tag) in zip(hashes, page.blocks, strict=True)}
                tokens = [{"token": token, "n": n, "frame": frames[token], "article": article} for token, n in Counter(hashes).items()]
                for tag, n in page.tags.items():
                    e = once.get(tag)
                    more = {"letters": e.letters, "titled": int(e.titled), "depth": e.depth} if e else {}
                    tokens.append({"token": hash_text(tag), "n": n, **more})
                found.append((blocks, [{"token": hash_text(e.tag), "first": e.first, "n": e.end - e.first} for e in once.values()], tokens))
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (block_type, element_type, token_type), strict=True)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("page_id", "url", "host")), *columns], names)

    names = ["page_id", "url", "host", "blocks", "elements", "tokens"]
    block_type = pa.list_(pa.struct([("text", pa.string()), ("token", pa.int64()), ("likely", pa.bool_())]))
    element_type = pa.list_(pa.struct([("token", pa.int64()), ("first", pa.int32()), ("n", pa.int32())]))
    counts = [(c, pa.int32()) for c in ("letters", "titled", "depth")]
    token_type = pa.list_(pa.struct([("token", pa.int64()), ("n", pa.int32()), ("frame", pa.int64()), ("article", pa.int64()), *counts]))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")
    ).withColumn("host", F.xxhash64(host_and_path(F.col("url"))[0]))
    schema = (
        "page_id long, url string, host long, blocks array<struct<text: string, token: long, likely: boolean>>, "
        "elements array<struct<token: long, first: int, n: int>>, "
        "tokens array<struct<token: long, n: int, frame: long, article: long, letters: int, titled: int, depth: int>>"
    )
    return rows.mapInArrow(run, schema)


def hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def occurrences(parsed: DataFrame, least_pages: int) -> DataFrame:
    """For each host the tokens that ``least_pages`` pages hold, with their occurrence vectors (by hash) and sums."""
    tokens = parsed.select("page_id", "host", F.inline("tokens"))
    vectors = tokens.groupBy("host", "token", "frame").agg(
        F.bit_xor(F.xxhash64("page_id", "n")).alias("vector"),
        F.count("*").alias("pages"),
        F.count_distinct("article").alias("articles"),
        *[F.sum(c).alias(c) for c in ("letters", "titled")],
        F.min("depth").alias("depth"),
    )
    return vectors.where(F.col("pages") >= least_pages)


def template_texts(vectors: DataFrame, least_pages: int) -> DataFrame:
    """host and texts: the tokens of blocks that belong to the host's template.

    Such a block shares its occurrence vector with the tag right before it and with at least
    ``LEAST_TAGS`` tags in all, over ``least_pages`` different articles. Copies of one article
    say nothing about what is constant, so they count once.
    """
    tags = vectors.where("frame is null").groupBy("host", "vector", "pages").agg(F.collect_set("token").alias("tags"))
    texts = vectors.where(F.col("frame").isNotNull() & (F.col("articles") >= least_pages)).join(tags, ["host", "vector", "pages"])
    framed = texts.where(F.array_contains("tags", F.col("frame")) & (F.size("tags") >= LEAST_TAGS))
    return framed.groupBy("host").agg(F.collect_list("token").alias("texts"))


def article_elements(vectors: DataFrame) -> DataFrame:
    """host and element: the innermost template element with at least half of the host's pages, letters and headlines."""
    elements = vectors.where("depth is not null")
    most = elements.groupBy("host").agg(*[F.max(c).alias(f"most_{c}") for c in ("pages", "letters", "titled")])
    holds = " and ".join(f"2 * {c} >= most_{c}" for c in ("pages", "letters", "titled"))
    return elements.join(most, "host").where(holds).groupBy("host").agg(F.max_by("token", F.struct("depth", "letters", "token")).alias("element"))


def extract_text(pages: DataFrame, least_pages: int = 5) -> DataFrame:
    """The article text of every page: page_id, url, text and n_chars, one row per input row.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by line ends. A host has a template if ``least_pages`` pages share it; texts
    count as part of it only if so many different articles share them and the tags around them.
    A null page or one without text gives an empty string. Other columns are ignored.
    """
    parsed = parsed_pages(pages)
    vectors = staged(occurrences(parsed, least_pages))
    template = article_elements(vectors).join(template_texts(vectors, least_pages), "host", "full")
    chosen = F.when(F.col("slots").isNull(), F.filter("blocks", lambda block: block["likely"])).otherwise(
        F.slice("blocks", F.col("slots.first") + 1, F.col("slots.n"))
    )
    constant = F.coalesce("texts", F.expr("cast(array() as array<bigint>)"))
    text = F.array_join(F.transform(F.filter(chosen, lambda block: ~F.array_contains(constant, block["token"])), lambda block: block["text"]), "\n")
    # a host may hold a third of all pages, so each host's pages are spread over several keys
    spread = template.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(HOST_SPREAD - 1))))
    pages = parsed.drop("tokens").withColumn("salt", F.expr(f"cast(pmod(xxhash64(page_id), {HOST_SPREAD}) as int)"))
    found = pages.join(spread, ["host", "salt"], "left").withColumn("slots", F.try_element_at(F.filter("elements", lambda e: e["token"] == F.col("element")), F.lit(1)))
    return found.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the text of all pages."""
    return extract_text(read_table(spark, source_dir, "pages"))
