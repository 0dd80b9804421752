"""Main text of web pages by tree scoring.

A page is parsed into its element tree. Blocks of text pass points for length
and commas to the elements around them; an element's points are discounted by
the share of its text that is links. The best element is the article, together
with all that stands beside it and is not mostly links. Menus, headers, footers, sidebars,
notices, adverts, forms, scripts, styles and reader comments are left out by
element name, role, class and id. But page layouts use the same names for what
surrounds an article, so an element that holds the article stays, and so does one
that holds most of a page without a marked article. Comments never do.

Blocks are joined in page order by one line end; white space inside a block
becomes one blank. Nothing else is dropped or shortened.

Defined results: a null or empty page, or one without text, gives an empty
text; unclosed and misplaced tags are repaired as browsers do for paragraphs,
list items and table cells; repeated rows get equal texts; other columns are
not read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from treeline.operators.shipping import ship_module

# A quote opens a value only after an equals sign.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?/][^>]*>", re.S)
_ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role|style|hidden|aria-hidden)(?![\w-])\s*(?:=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)

# Elements whose content is not markup, or never text of the page.
_RAW = {t: re.compile(rf"</{t}\b[^>]*>", re.I) for t in ("script", "style", "title", "textarea", "noscript", "template", "iframe")}
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
strike strong sub sup time tt u var""".split())
_NEVER_TEXT = set("button select svg canvas object head".split())
_SIDE_TAGS = set("nav footer aside form dialog menu".split())
# A new one of these ends an open one of the same kind.
_ENDS = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"},
         "dd": {"dt", "dd"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body", "td", "th", "blockquote"}
# Class names and ids of side content end in one of these words, or in one and words that name a part of a page.
_COMMENT = re.compile(r"comments?|commentlist|disqus|replies", re.I)
_SIDE = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|dropdown|footer|login|masthead|menu|modal|nav\w*|newsletter|notice|notification|"
    r"pager|pagination|popup|promo\w*|recommend\w*|related|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|subscription|toolbar|"
    r"widget", re.I)
_PARTS = set("""area bar body bottom box block button buttons card cards container content form header icon icons inner item items left link
links list lists main outer page panel right section site slot text thread title top unit wrap wrapper""".split())
_STATES = {"has", "no", "with", "without"}
_SIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
# Whether an element belongs to the article: it does; if it holds the article or most of the page; only if it holds the article; never.
KEPT, SIDE, COMMENTS, DROPPED = range(4)
# A block's points reach so many elements above it.
LEVELS = 8


class _Element:
    __slots__ = ("tag", "parent", "kind", "marked", "block", "in_link", "skipped", "points", "length", "linked", "part")

    def __init__(self, tag: str, parent: _Element | None, kind: int, marked: bool):
        self.tag, self.parent, self.kind, self.marked = tag, parent, kind, marked
        inline = tag in _INLINE and parent is not None
        self.block = parent.block if inline else self
        self.in_link = tag == "a" or inline and parent.in_link
        self.skipped, self.part = False, None
        self.points, self.length, self.linked = 0.0, 0, 0


def _named(names: str, words: re.Pattern) -> bool:
    """Does one of the names, such as ``site-menu-left``, say that an element is what ``words`` stand for?"""
    for name in names.split():
        parts = [p for p in re.split(r"[_-]+", name) if p]
        while parts and not words.fullmatch(parts[-1]) and (parts[-1].lower() in _PARTS or parts[-1].isdigit()):
            parts.pop()
        if parts and parts[0].lower() not in _STATES and words.fullmatch(parts[-1]):
            return True
    return False


def _kind(tag: str, attributes: str, inside_article: bool) -> int:
    if tag in _NEVER_TEXT:
        return DROPPED
    kind = SIDE if tag in _SIDE_TAGS or tag == "header" and not inside_article else KEPT
    if not attributes or tag in ("html", "body", "main"):
        return kind
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"' ")
        if name == "hidden" and value.lower() != "until-found" or name == "aria-hidden" and value.lower() == "true" \
                or name == "style" and "display:none" in value.replace(" ", "").lower():
            return DROPPED
        if name in ("class", "id") and _named(value, _COMMENT):
            kind = max(kind, COMMENTS)
        elif tag != "article" and (name in ("class", "id") and _named(value, _SIDE) or name == "role" and value.lower() in _SIDE_ROLES):
            kind = max(kind, SIDE)
    return kind


def _parse(html: str) -> tuple[list[_Element], list[tuple[_Element, list[tuple[_Element, str]]]]]:
    """All elements in page order, and every block as its enclosing element and its pieces of text with theirs."""
    root = _Element("html", None, KEPT, False)
    elements, open_elements, is_open = [root], [root], Counter()
    blocks, pieces, at = [], [], 0

    def flush() -> None:
        if pieces:
            blocks.append((open_elements[-1].block, list(pieces)))
            pieces.clear()

    def add(raw: str) -> None:
        if raw:
            pieces.append((open_elements[-1], unescape(raw) if "&" in raw else raw))

    def close(depth: int) -> None:
        is_open.subtract(e.tag for e in open_elements[depth:])
        del open_elements[depth:]

    while match := _MARKUP.search(html, at):
        add(html[at:match.start()])
        at, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        if tag in _RAW and not match[1]:
            end = _RAW[tag].search(html, at)
            at = end.end() if end else len(html)
        elif tag in _EMPTY:
            if tag == "hr":
                flush()
            elif tag == "br":
                pieces.append((open_elements[-1], " "))
        elif match[1]:
            if tag not in _INLINE:
                flush()
            for i in range(len(open_elements) - 1, 0, -1) if is_open[tag] > 0 else ():
                if open_elements[i].tag == tag:
                    close(i)
                    break
                if tag in _INLINE and open_elements[i].tag not in _INLINE:
                    break
        else:
            if tag not in _INLINE:
                flush()
                ends = _ENDS.get(tag, set()) | {"p"}
                for i in range(len(open_elements) - 1, 0, -1) if any(is_open[t] > 0 for t in ends) else ():
                    if open_elements[i].tag in ends:
                        close(i)
                        if tag != "tr":
                            break
                    elif open_elements[i].tag in _SCOPES:
                        break
            kind = _kind(tag, match[3], is_open["article"] > 0)
            if not match[3].endswith("/") or tag not in ("svg", "path"):
                elements.append(_Element(tag, open_elements[-1], kind, tag == "main" or tag == "article" and kind == KEPT))
                open_elements.append(elements[-1])
                is_open[tag] += 1
    add(html[at:])
    flush()
    return elements, blocks


def _skip_sides(elements: list[_Element], blocks: list) -> None:
    """Mark the elements that do not belong to the article, with all that is in them."""
    for _, pieces in blocks:
        for e, text in pieces:
            e.length += len(text.strip())
    holds_article = {e for e in elements if e.marked}
    any_article = bool(holds_article)
    for e in reversed(elements[1:]):
        if e.kind != DROPPED:
            e.parent.length += e.length
            if e in holds_article:
                holds_article.add(e.parent)
    for e in elements[1:]:
        most = not any_article and 2 * e.length > elements[0].length
        e.skipped = e.parent.skipped or e.kind == DROPPED or e.kind != KEPT and e not in holds_article and not (most and e.kind == SIDE)
    for e in elements:
        e.length = 0


def main_text(html: str | None) -> str:
    """The article of one page, blocks joined by line ends."""
    elements, found = _parse(html or "")
    _skip_sides(elements, found)
    blocks = []
    for owner, pieces in found:
        kept = [(e, text) for e, text in pieces if not e.skipped]
        text = " ".join("".join(t for _, t in kept).split())
        if text:
            linked = min(sum(len(t.strip()) for e, t in kept if e.in_link), len(text))
            blocks.append((owner, text, linked))
            points = (1 + text.count(",") + min(len(text) / 100, 3)) if len(text) >= 25 else len(text) / 100
            owner.length += len(text)
            owner.linked += linked
            holder = owner if owner.tag in _SCOPES or owner.parent is None else owner.parent
            for level in range(LEVELS):
                holder.points += points / max(1, 2 * level)
                holder = holder.parent
                if holder is None:
                    break
    if not blocks:
        return ""
    for e in reversed(elements[1:]):
        e.parent.length += e.length
        e.parent.linked += e.linked

    best = max((e for e in elements if e.length), key=lambda e: e.points * (1 - e.linked / e.length))
    around = best
    while around is not None:
        if around.marked:
            best = around
        around = around.parent
    # An element that only wraps the best one has the same text; what stands beside the wrapper is beside the article.
    while not best.marked and best.parent is not None and best.parent.length == best.length:
        best = best.parent

    # The best element or the sibling of it that an element is in; their parent for itself.
    for e in elements:
        beside = e is best or e is best.parent or e.parent is not None and e.parent is best.parent
        e.part = e if beside else e.parent.part if e.parent is not None else None
    sizes: dict[_Element | None, list[int]] = {}
    for owner, text, linked in blocks:
        size = sizes.setdefault(owner.part, [0, 0])
        size[0] += len(text)
        size[1] += linked
    return "\n".join(text for owner, text, _ in blocks
                     if owner.part is best or owner.part is not None and 2 * sizes[owner.part][1] <= sizes[owner.part][0])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            texts = [main_text(x.as_py()) for x in part.column("html")]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page row."""
    ship_module(__name__)
    types = {f.name: f.dataType.simpleString() for f in pages.select("page_id", "url").schema}
    return pages.select("page_id", "url", "html").mapInArrow(
        _texts, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page of a table folder."""
    return extract_text(spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet"))
