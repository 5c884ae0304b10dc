"""Main text of web pages, by deducing the template that pages of a host share.

Tokens are the opening and closing tags of elements (with class and id) and the
texts of blocks. Tokens that occur equally often on each of a host's pages have the
same occurrence vector and form an equivalence class. A class that holds both ends
of an element nests: it comes from the template, not from the data, and its
elements bound slots. What else such a class holds is the template's own text, which
is dropped wherever it stands.

The main slot is the article or main element if that holds most of the host's text,
otherwise the innermost element that keeps practically all of it. Slots for
navigation, adverts or comments hold other text on each page, so the template can't tell
them from an article; they are known by their tag, or by a class or id that says so.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import in_slices, stored

# Elements whose content is never part of an article.
BOILERPLATE_TAGS = frozenset({
    "aside", "button", "datalist", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "select", "svg",
    "title"})
# Words of a class or id that mark an element as boilerplate, if all others only name a part of a page.
BOILERPLATE_WORDS = frozenset({
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "popup", "promo", "related", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "widget"})
PART_WORDS = frozenset({
    "area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "form",
    "global", "icons", "inner", "item", "items", "left", "link", "links", "list", "main", "outer", "page", "panel",
    "posts", "primary", "reader", "right", "secondary", "section", "signup", "site", "slot", "text", "thread", "top",
    "unit", "user", "wrap", "wrapper"})
# Elements that hold the article, whatever their class says of the page.
CONTENT_TAGS = frozenset({"article", "body", "html", "main"})
INLINE_TAGS = frozenset({
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr"})
VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"})
# Elements that HTML lets end without a closing tag, with the tags that end them. They aren't template slots.
_CELLS, _TERMS = {"td", "th", "tr", "tbody", "tfoot"}, {"dd", "dt"}
LOOSE_TAGS = {
    "li": {"li"}, "option": {"option"}, "dd": _TERMS, "dt": _TERMS, "td": _CELLS, "th": _CELLS, "tr": _CELLS - {"td", "th"},
    "p": {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form",
          "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "section",
          "table", "ul"} | _TERMS | _CELLS}
# With fewer pages, equal vectors are likely by chance, and no text counts as the template's.
TEMPLATE_PAGES = 10

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass
class Element:
    key: str
    depth: int
    begin: int                # of the text before it: number of parts
    end: int | None = None
    closed: bool = False
    boilerplate: bool = False


@dataclass
class Page:
    parts: list[str] = field(default_factory=list)  # text between tags, with a space for a block's border
    borders: list[int] = field(default_factory=list)  # where those spaces are
    elements: list[Element] = field(default_factory=list)


def _names_boilerplate(name: str) -> bool:
    """Whether a class or id such as ``cookieNotice`` or ``comment-list`` says so; ``notice-of-meeting`` doesn't."""
    words = {w for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) if len(w) > 1}
    return not words.isdisjoint(BOILERPLATE_WORDS) and words <= BOILERPLATE_WORDS | PART_WORDS


def _element(tag: str, attributes: str, depth: int, begin: int) -> Element:
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)).split() if attributes else []
    if tag in CONTENT_TAGS:
        return Element(tag, depth, begin)
    words = re.findall(r"[a-z]+", " ".join(names).lower())
    return Element(".".join([tag, *words]), depth, begin,
                   boilerplate=tag in BOILERPLATE_TAGS or any(map(_names_boilerplate, names)))


def _close(open_elements: list[tuple[str, Element]], first: int, end: int) -> None:
    """End the open elements from the given one on."""
    for _, element in open_elements[first:]:
        element.end = end
    del open_elements[first:]


def _close_loose(open_elements: list[tuple[str, Element]], tag: str, end: int) -> None:
    """End paragraphs, list items and cells that an opening tag ends."""
    while True:
        last = len(open_elements) - 1
        while last >= 0 and open_elements[last][0] in INLINE_TAGS:
            last -= 1
        if last < 0 or tag not in LOOSE_TAGS.get(open_elements[last][0], ()):
            return
        _close(open_elements, last, end)


def parse(text: str | None) -> Page:
    """Texts and elements of a page. Elements left open end with the one around them."""
    page, open_elements, at = Page(), [], 0
    text = text or ""
    for found in _MARKUP.finditer(text):
        if found.start() > at:
            page.parts.append(html.unescape(text[at:found.start()]))
        at, tag = found.end(), (found[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE_TAGS:
            if not found[2]:
                _close_loose(open_elements, tag, len(page.parts))
            page.borders.append(len(page.parts))
            page.parts.append(" ")
        if tag in VOID_TAGS:
            continue
        if not found[2]:
            element = _element(tag, found[4], len(open_elements), len(page.parts))
            if tag == "header":  # the site's, unless it is in an article or holds the title
                element.boilerplate |= not any(name in ("article", "main") for name, _ in open_elements)
            elif tag == "h1":
                for name, around in open_elements:
                    if name == "header":
                        around.boilerplate = False
            if tag not in LOOSE_TAGS or element.boilerplate:
                page.elements.append(element)
            open_elements.append((tag, element))
        else:
            first = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == tag), None)
            if first is not None:
                open_elements[first][1].closed = True
                _close(open_elements, first, len(page.parts))
    if at < len(text):
        page.parts.append(html.unescape(text[at:]))
    _close(open_elements, 0, len(page.parts))
    return page


def texts(page: Page) -> Iterator[tuple[str, int, int]]:
    """The token, begin and end of each block's text outside boilerplate."""
    covered = [(e.begin, e.end) for e in page.elements if e.boilerplate]
    begin, hidden, at = 0, 0, 0
    for border in (*page.borders, len(page.parts)):
        while at < len(covered) and covered[at][0] <= begin:
            hidden, at = max(hidden, covered[at][1]), at + 1
        text = " ".join("".join(page.parts[begin:border]).split()) if begin >= hidden else ""
        if text:
            yield "=" + blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest(), begin, border
        begin = border + 1


def _slots(page: Page, key: str) -> list[Element]:
    """The outermost elements of this key, in page order; those in boilerplate only if there are no others."""
    free, hidden, end, covered = [], [], 0, 0
    for e in page.elements:  # in the order in which they open
        if e.boilerplate:
            covered = max(covered, e.end)
        elif e.begin >= end and e.key == key:
            (hidden if e.begin < covered else free).append(e)
            end = e.end
    return free or hidden


def article(page: Page, main: str | None, fixed: list[str] | None = None) -> str:
    """The text of the main slots, or of the page's own articles, without boilerplate.

    ``fixed`` are the tokens of the template's own texts.
    """
    if fixed:
        for token, begin, end in texts(page):
            if token in fixed:
                page.parts[begin:end] = [""] * (end - begin)
    slots = next(filter(None, (_slots(page, key) for key in (main, "article", "main", "body") if key)), None)
    kept = []
    for begin, end in [(e.begin, e.end) for e in slots] if slots else [(0, len(page.parts))]:
        kept += [*_usual_text(page, begin, end), " "]
    return " ".join("".join(kept).split())


def _usual_text(page: Page, begin: int, end: int) -> list[str]:
    """The parts from ``begin`` to ``end`` without the boilerplate elements that open there."""
    kept, at = [], begin
    for element in page.elements:
        if element.boilerplate and at <= element.begin < end:
            kept += page.parts[at:element.begin]
            at = max(at, element.end)
    return kept + page.parts[at:end]


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page its tokens: how often they occur, how deep, and how much text they hold."""
    names = ["host", "page_id", "token", "times", "depth", "chars"]
    for batch in in_slices(batches, 500):
        rows: list[tuple] = []
        for host, number, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            page, seen, ends = parse(text), {}, {}
            sizes = [0]
            for part in page.parts:
                sizes.append(sizes[-1] + len(part))
            poor = [(e.begin, e.end) for e in page.elements if e.boilerplate]
            for e in page.elements:
                held = 0
                if not e.boilerplate and e.begin >= ends.get(e.key, 0):  # not in another one of its key
                    held, at, ends[e.key] = sizes[e.end] - sizes[e.begin], e.begin, e.end
                    for begin, end in poor[bisect_left(poor, (e.begin, 0)):]:
                        if begin >= e.end:
                            break
                        if begin >= at:
                            held, at = held - sizes[end] + sizes[begin], end
                for token in (e.key, "/" + e.key) if e.closed else (e.key,):
                    times, depth, chars = seen.get(token, (0, e.depth, 0))
                    seen[token] = (times + 1, depth, chars + held)
            for token, begin, end in texts(page):
                times, _, chars = seen.get(token, (0, 0, 0))
                seen[token] = (times + 1, 0, chars + sizes[end] - sizes[begin])
            rows += [(host, number, token, *found) for token, found in seen.items()]
            rows.append((host, number, "", 1, 0, sizes[-1]))
        kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*rows) if rows else [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def main_slots(pages: DataFrame, work_dir: str) -> DataFrame:
    """For each host ``main``, the token of the element that holds its articles, and ``fixed``, those of template texts.

    ``pages`` has ``host``, ``page_id`` and ``html``.
    """
    tokens = pages.select("host", "page_id", "html").mapInArrow(
        _tokens, "host string, page_id long, token string, times long, depth long, chars long")
    # The sum over pages of a hash of page and count stands for the occurrence vector.
    vectors = stored(tokens.groupBy("host", "token").agg(
        F.sum(F.xxhash64("page_id", "times").cast("decimal(20,0)")).alias("vector"), F.count(F.lit(1)).alias("pages"),
        F.avg("depth").alias("depth"), F.sum("chars").alias("chars")),
        f"{work_dir}/vectors")
    whole = vectors.where("token = ''").select("host", F.col("pages").alias("all_pages"))
    frequent = vectors.where("token <> ''").join(whole, "host").where("2 * pages >= all_pages")
    ends = frequent.where("token like '/%'").select("host", "vector", F.expr("substr(token, 2)").alias("token"))
    nested = frequent.join(ends, ["host", "vector", "token"], "left_semi")
    most = nested.groupBy("host").agg(F.max("chars").alias("most"))
    named = F.when(F.col("token") == "article", 2).when(F.col("token") == "main", 1).otherwise(0)
    main = (nested.join(most, "host").withColumn("named", named)
            .where("chars > 0 and (100 * chars >= 98 * most or named > 0 and 2 * chars >= most)")
            .groupBy("host").agg(F.max_by("token", F.struct("named", "depth", "token")).alias("main")))
    # Texts in a class that nests. Where they make up most of the text, the pages are copies of each other.
    classes = nested.select("host", "vector").distinct()
    fixed = (frequent.where(f"token like '=%' and pages >= {TEMPLATE_PAGES}").join(classes, ["host", "vector"], "left_semi")
             .groupBy("host").agg(F.collect_list("token").alias("fixed"), F.sum("chars").alias("fixed_chars"))
             .join(most, "host").where("2 * fixed_chars <= most").select("host", "fixed"))
    return main.join(fixed, "host", "left")


def extract_articles(pages: DataFrame, work_dir: str) -> DataFrame:
    """The main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns ``page_id``, ``url`` and ``text``: without markup and boilerplate, white
    space as single spaces. Text that the template puts on the pages of a host is
    dropped, if the host has at least ``TEMPLATE_PAGES`` of them. A page without text, or a null html, has an empty text.
    Pages without a host share a template of their own. Where a host has no common
    template, the page's own article, main or body element is taken. Rows are never
    dropped or merged; an empty table gives no rows.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"),
        F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[^/]*//(?:[^/@?#]*@)?([^/:?#]*)", 1)).alias("host"))
    slots = stored(main_slots(rows, work_dir), f"{work_dir}/slots")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 500):
            found = [article(parse(text), main, fixed) for text, main, fixed in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())],
                                             ["page_id", "url", "text"])

    return (rows.join(slots, "host", "left").select("page_id", "url", "html", "main", "fixed")
            .mapInArrow(run, "page_id long, url string, text string"))
