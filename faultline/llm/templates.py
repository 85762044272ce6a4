"""Main text of web pages, found through the template that a host's pages share.

A page consists of tokens: its layout elements and its lines of text.  Tokens
that occur equally often on every page of a host form a class.  A line in the
class of an element around it is printed by the template; what differs
between pages fills the template's slots, and the main slot holds the article."""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import cut_lineage

#: Comments, tags and declarations.  A quoted attribute may hold any character;
#: if its quotes do not pair up, the tag ends at the next bracket.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+(?=>)|[^<>]*)>|<[!?][^>]*>""", re.S
)
MARKS = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACES = re.compile(r"[ \t-\r]+")
DIGITS = re.compile(r"\d+")

#: Elements that may hold part of a page's layout.
CONTAINERS = frozenset("article aside body div footer form header main nav section table td".split())
#: Elements that start a line of their own.
BLOCKS = CONTAINERS | frozenset(
    "address blockquote caption dd dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre th tr ul".split()
)
#: Elements whose content is not markup; it runs to their own end tag.
RAW = frozenset("script style textarea title iframe noscript template svg".split())
#: Elements that are never part of an article.
ASIDE = frozenset("aside button footer form head header label nav select".split())
#: The same, told by a word of the class, id or role, unless the element holds
#: most of the page's text: wrappers are often named after what else they hold.
ASIDE_MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comment(?:s|[_-]?(?:list|area|form|thread|section))?|complementary|consent|contentinfo|cookies?|disqus"
    r"|footer|header|login|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|search"
    r"|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Elements that such words never mark.
UNMARKED = frozenset("body html main".split())
#: Elements with text of their own; the word must be a whole class, id or role there.
TEXT = frozenset("a b blockquote em figcaption figure h1 h2 h3 h4 h5 h6 i p pre span strong".split())
#: Elements that end when the next of their kind starts, unless a new table or list lies between.
FOLLOWED = {
    "td": ("td th", "table"), "th": ("td th", "table"), "tr": ("tr", "table"), "li": ("li", "ul ol"), "p": ("p", "td li div"),
    "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"),
}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclass
class Line:
    """Text of one block and the layout elements around it."""

    path: tuple[str, ...]
    aside: bool
    text: str
    #: Numbers of the elements around it that a word marks as no article.
    marked: tuple[int, ...] = ()


@dataclass
class Open:
    name: str
    token: str | None
    aside: bool
    marked: int | None


@dataclass
class Page:
    lines: list[Line] = field(default_factory=list)
    #: How often each layout element occurs, by its path.
    tokens: dict[tuple[str, ...], int] = field(default_factory=dict)


def read_page(source: str) -> Page:
    """Split a page into lines and layout tokens.

    End tags close everything inside their element; tags without a partner
    are ignored.  Character references are decoded and white space becomes
    one space."""
    page, stack, words, at = Page(), [], [], 0
    seen: list[tuple[tuple[str, ...], tuple[int, ...]]] = []

    def marks_around() -> tuple[int, ...]:
        return tuple(o.marked for o in stack if o.marked is not None)

    def flush() -> None:
        text = SPACES.sub(" ", html.unescape("".join(words))).strip(" ")
        words.clear()
        if text:
            path = tuple(o.token for o in stack if o.token)
            page.lines.append(Line(path, any(o.aside for o in stack), text, marks_around()))

    def follow(name: str) -> None:
        """Close the element before, if its end tag was left out."""
        alike, within = (words.split() for words in FOLLOWED.get(name, ("", "")))
        for i in range(len(stack) - 1, -1, -1) if alike else ():
            if stack[i].name in within:
                return
            if stack[i].name in alike:
                del stack[i:]
                return

    while match := MARKUP.search(source, at):
        words.append(source[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        name = match[2].lower()
        if match[1]:
            if any(o.name == name for o in stack):
                if name in BLOCKS or any(o.name in BLOCKS for o in stack[max(i for i, o in enumerate(stack) if o.name == name) :]):
                    flush()
                while stack.pop().name != name:
                    pass
            elif name in BLOCKS:
                flush()
            continue
        if name in RAW:
            if not match[3].endswith("/"):
                end = re.compile(f"</{name}\\s*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            continue
        if name in BLOCKS:
            flush()
            follow(name)
        elif name == "br":
            words.append(" ")
        if name in VOID or match[3].endswith("/"):
            continue
        marks = " ".join(next(filter(None, m), "") for m in MARKS.findall(match[3]))
        hidden = re.search(r"display\s*:\s*none|(?:^|\s)hidden(?:\s|=|$)", match[3], re.I) is not None
        named = any(map(ASIDE_MARKS.fullmatch, marks.split())) if name in TEXT else ASIDE_MARKS.search(marks)
        marked = match.start() if name not in UNMARKED and named else None
        token = f"{name} {DIGITS.sub('#', marks)}".strip() if name in CONTAINERS else None
        # The header of an article holds its headline.
        aside = name in ASIDE and not (name == "header" and any(o.name in ("article", "main") for o in stack))
        stack.append(Open(name, token, aside or hidden, marked))
        if token and not any(o.aside for o in stack):
            seen.append((tuple(o.token for o in stack if o.token), marks_around()))
    words.append(source[at:])
    flush()

    held: dict[int, int] = {}
    for line in page.lines:
        for mark in () if line.aside else line.marked:
            held[mark] = held.get(mark, 0) + len(line.text)
    half = sum(len(line.text) for line in page.lines if not line.aside) / 2
    for line in page.lines:
        line.aside = line.aside or any(held.get(m, 0) <= half for m in line.marked)
    for path, marked in seen:
        if all(held.get(m, 0) > half for m in marked):
            page.tokens[path] = page.tokens.get(path, 0) + 1
    return page


def slot_sizes(page: Page) -> dict[tuple[str, ...], int]:
    """Characters of article text inside each layout element."""
    sizes = dict.fromkeys(page.tokens, 0)
    for line in page.lines:
        if not line.aside:
            for depth in range(1, len(line.path) + 1):
                if line.path[:depth] in sizes:
                    sizes[line.path[:depth]] += len(line.text)
    return sizes


def main_slot(tokens: Iterable[tuple[tuple[str, ...], int]]) -> tuple[str, ...] | None:
    """The element that holds the article, of (path, characters) pairs.

    An article or main element, if there is one; else the innermost element
    that still has nine tenths of the text."""
    sizes = dict(tokens)
    if not sizes:
        return None
    for name in ("article", "main"):
        named = [p for p in sizes if p[-1].split(" ")[0] == name and sizes[p]]
        if named:
            return max(named, key=lambda p: (sizes[p], -len(p), p))
    most = max(sizes.values())
    return max((p for p in sizes if sizes[p] >= 0.9 * most), key=lambda p: (len(p), sizes[p], p))


def line_key(line: Line) -> int:
    """A 64-bit hash of a line's text and place."""
    data = "\t".join((*line.path, "", line.text)).encode("utf-8", "surrogatepass")
    return xxhash.xxh64_intdigest(data) - (1 << 63)


def main_text(source: str | None, slot: str | None, printed: Iterable[int] = ()) -> str:
    """Text inside the given layout element, without the ``printed`` lines of the
    template; without an element, the page is judged by its own layout.

    Articles beside the chosen one belong to the text, whatever their class.  If
    the element is only known by its size, so do headings and paragraphs that
    stand right beside it."""
    page = read_page(source or "")
    path = tuple(slot.split("\t")) if slot else main_slot(slot_sizes(page).items()) or ()
    around, kind = path[:-1], path[-1].split(" ")[0] if path else ""

    def belongs(line: tuple[str, ...]) -> bool:
        if line[: len(path)] == path:
            return True
        if kind == "article":
            return line[: len(around)] == around and line[len(around) : len(path)] != () and line[len(around)].split(" ")[0] == kind
        return kind != "main" and line == around

    keys = frozenset(printed)
    return "\n".join(x.text for x in page.lines if not x.aside and belongs(x.path) and not (keys and line_key(x) in keys))


def layout_key(page: Page) -> str:
    """Equal for pages with the same layout elements, each equally often."""
    return xxhash.xxh64_hexdigest(repr(sorted(page.tokens.items())))


TOKENS = {
    "host": pa.string(), "layout": pa.string(), "path": pa.string(), "once": pa.bool_(), "line": pa.int64(),
    "n": pa.int64(), "size": pa.int64(), "vector": pa.decimal128(38, 0),
}


def page_tokens(pages: DataFrame) -> DataFrame:
    """Layout elements and lines of all pages, added up per task.

    ``vector`` is the sum of hash(page) x occurrences: equal for two tokens of a
    host if they occur equally often on every page, and it adds up without
    bringing a host's pages together.  ``n`` counts pages, ``size`` characters
    of text.  A line is known by its hash and the path around it."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, list[int]] = {}

        def add(key: tuple, n: int, size: int, vector: int) -> None:
            entry = found.setdefault(key, [0, 0, 0])
            entry[0] += n
            entry[1] += size
            entry[2] += vector

        for batch in batches:
            for host, source in zip(*(c.to_pylist() for c in batch.columns)):
                page = read_page(source or "")
                sizes, layout = slot_sizes(page), layout_key(page)
                mark = xxhash.xxh64_intdigest((source or "").encode("utf-8", "surrogatepass")) >> 2
                for path, n in page.tokens.items():
                    add((host, layout, "\t".join(path), n == 1, None), 1, sizes[path], mark * n)
                seen = set()
                for line in page.lines:
                    if not line.aside:
                        key = line_key(line)
                        add((host, None, "\t".join(line.path), None, key), key not in seen, len(line.text), mark)
                        seen.add(key)
                if len(found) > 50_000:
                    yield rows(found)
                    found.clear()
        yield rows(found)

    def rows(found: dict[tuple, list[int]]) -> pa.RecordBatch:
        columns = list(zip(*((*k, *v[:2], Decimal(v[2])) for k, v in found.items()))) or [()] * len(TOKENS)
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, TOKENS.values())], list(TOKENS))

    kinds = "host string, layout string, path string, once boolean, line long, n long, size long, vector decimal(38,0)"
    return pages.select("host", "html").mapInArrow(task, kinds)


def printed_lines(elements: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines that belong to the template: host, path and line.

    Such a line has the occurrence vector of an element around it.  A class is
    valid only if it leaves most of the element's text to slots; otherwise
    the pages are copies of each other, and their text is no template."""
    whole = elements.groupBy("host", F.col("path").alias("around")).agg(
        F.sum("vector").alias("vector"), F.sum("size").alias("room")
    )
    parts = F.split("path", "\t")
    inside = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "\t"))
    alike = lines.select("host", "path", "line", "size", "vector", F.explode(inside).alias("around")).join(whole, ["host", "around", "vector"])
    valid = alike.groupBy("host", "around").agg(F.sum("size").alias("fixed"), F.first("room").alias("room")).where("2 * fixed <= room")
    return alike.join(valid.select("host", "around"), ["host", "around"]).select("host", "path", "line").distinct()


def host_templates(pages: DataFrame, least: int = 10) -> DataFrame:
    """The article slot and the printed lines of each layout, from ``host`` and ``html``.

    Pages with the same layout first choose a slot among the elements that
    occur once on them, and article and main elements.  A layout's final
    slot is the one of its elements that most of the host's pages with that
    element chose: a wrapper around every page loses to the article inside it,
    and one odd page changes nothing for the others.  A line can only be
    printed by the template if it is on ``least`` pages or more, and on every page
    that has the element around it, so a sentence that many articles share
    stays text.  No group is larger than a layout, however many pages a
    host has.  Returns host, layout, slot and printed.
    """

    @F.pandas_udf("string")
    def slot(paths: pd.Series, sizes: pd.Series) -> pd.Series:
        best = [main_slot((tuple(p.split("\t")), s) for p, s in zip(*c)) for c in zip(paths, sizes)]
        return pd.Series(["\t".join(b) if b else None for b in best], dtype=object)

    sums = [F.sum(c).alias(c) for c in ("n", "size", "vector")]
    tokens = page_tokens(pages).groupBy("host", "layout", "path", "once", "line").agg(*sums)
    kept = cut_lineage(tokens.where(F.col("line").isNull() & (F.col("size") > 0) | (F.col("n") >= least)))
    elements, lines = kept.where("line IS NULL").drop("line"), kept.where("line IS NOT NULL")
    named = F.col("path").rlike(r"(?:^|\t)(?:article|main)(?: [^\t]*)?$")
    valid = elements.where(F.col("once") | named).groupBy("host", "layout").agg(
        F.collect_list("path").alias("paths"), F.collect_list("size").alias("sizes"), F.max("n").alias("n")
    )
    chosen = valid.select("host", slot("paths", "sizes").alias("path"), "n").groupBy("host", "path").agg(F.sum("n").alias("chosen"))
    shares = elements.groupBy("host", "path").agg(F.sum("n").alias("all")).join(chosen, ["host", "path"])
    rated = elements.join(shares.select("host", "path", (F.col("chosen") / F.col("all")).alias("share")), ["host", "path"])
    order = F.struct(named.alias("named"), "share", F.size(F.split("path", "\t")).alias("depth"), "path")
    slots = rated.groupBy("host", "layout").agg(F.max_by("path", order).alias("slot"))
    # Each page of a layout has all of these lines, so a layout has no more than one page does.
    printed = elements.join(printed_lines(elements, lines), ["host", "path"])
    return slots.join(printed.groupBy("host", "layout").agg(F.collect_set("line").alias("printed")), ["host", "layout"], "left")


def extract_text(pages: DataFrame, sent_bytes: int = 32 << 20) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    Pages without a url form one host.  Null and empty pages have no text.
    Templates of up to ``sent_bytes`` in all go to every task, so that no page
    moves; more of them are joined by a shuffle of the pages, with the same result.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit(""))
    templates = cut_lineage(host_templates(pages.select(host.alias("host"), "html")))
    row_bytes = F.octet_length(F.concat_ws("", "host", "layout", "slot")) + 8 * F.coalesce(F.array_size("printed"), F.lit(0)) + 64
    if (templates.agg(F.sum(row_bytes)).first()[0] or 0) <= sent_bytes:
        templates = F.broadcast(templates)
    templates = templates.withColumnsRenamed({"host": "_host", "layout": "_layout"})

    @F.pandas_udf("string")
    def layout(sources: pd.Series) -> pd.Series:
        return pd.Series([layout_key(read_page(s or "")) for s in sources], dtype=object)

    @F.pandas_udf("string")
    def text(sources: pd.Series, slots: pd.Series, printed: pd.Series) -> pd.Series:
        return pd.Series([main_text(s, slot, lines) for s, slot, lines in zip(sources, slots, printed)], dtype=object)

    keyed = pages.select("page_id", "url", "html", host.alias("host"), layout("html").alias("layout"))
    same = (F.col("host") == F.col("_host")) & (F.col("layout") == F.col("_layout"))
    lines = F.coalesce("printed", F.array().cast("array<long>"))
    out = keyed.join(templates, same, "left").select("page_id", "url", text("html", "slot", lines).alias("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))
