"""Layout-aware text of HTML pages.

A page becomes a tree, with the end tags that authors leave out implied; then the
tree is rendered as a text browser would show it: hidden parts stay out, blocks are
set apart, list items are marked, and the cells of table rows are aligned in columns, each with
the lines it has. A table that only lays out a page is read cell by cell instead.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

VOID = set("area base basefont bgsound br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = set("head title script style template noscript iframe noembed noframes datalist object svg canvas audio video".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table ul".split()
)
#: Blocks with an empty line before and after them.
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: Open elements that a start tag closes, and the elements beyond which it closes nothing.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th", "caption"}, {"table"}),
    "th": ({"td", "th", "caption"}, {"table"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
#: What may stand in these elements; anything else ends them, as authors leave out their end tags.
HOLDS = {
    "head": set("base basefont bgsound link meta noframes noscript script style template title".split()),
    "colgroup": {"col", "template"},
}
P_LIMITS = {"table", "td", "th", "caption", "button", "object"}
#: What may lie in a table outside its cells; anything else there moves in front of the table.
TABLE_PARTS = {"table", "thead", "tbody", "tfoot", "tr"}
IN_TABLES = TABLE_PARTS | {"td", "th", "caption", "colgroup", "col", "script", "style", "template"}

#: Elements inside each other, at most; deeper ones lie next to each other, as in browsers.
DEEPEST = 300
#: A table with a longer line in a cell holds running text: it lays out a page and is not aligned.
LONGEST_CELL_LINE = 200
#: The most columns and rows that a cell may span, as in browsers; farther right, no cell reaches into later rows.
MOST_COLUMNS, MOST_ROWS = 1000, 65534

#: Comments, end tags, other declarations, start tags with their attributes, and text. A tag or quoted
#: value without an end reaches to the end of the page, so a page is read in linear time.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|</([a-zA-Z][^\s/>]*)[^>]*+>?|<[!?/][^>]*+>?"
    r"|<([a-zA-Z][^\s/>]*)((?:=\s*+\"[^\"]*+\"?|=\s*+'[^']*+'?|[^>])*+)>?|[^<]+|<",
    re.S,
)
ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s]+))?")
DISPLAY = re.compile(r"(?:^|[;\s{])display\s*:\s*([a-z-]+)", re.I)
VISIBILITY = re.compile(r"(?:^|[;\s{])visibility\s*:\s*([a-z]+)", re.I)
#: Rules of a style sheet; those inside others, which hold for some media only, and comments are left out.
COMMENT, NESTED_RULES = re.compile(r"/\*.*?(?:\*/|\Z)", re.S), re.compile(r"@[^{};]*+(?:;|\{(?:[^{}]*+\{[^{}]*+\})*+[^{}]*+\}?)")
RULE = re.compile(r"([^{}]*+)\{([^{}]*+)\}?")
#: Selectors of an element by its name, class or id.
SIMPLE = re.compile(r"[a-z][a-z0-9]*|(?:[a-z][a-z0-9]*)?[.#][\w-]+", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")


class Node:
    __slots__ = ("name", "children", "attributes")

    def __init__(self, name: str, attributes: str = ""):
        self.name, self.attributes, self.children = name, attributes, []

    def attribute(self, name: str) -> str | None:
        """An attribute's value, empty if it has none, or null if it is absent."""
        for key, value in ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return unescape(value.strip("\"'"))
        return None

    def number(self, name: str, default: int) -> int:
        """An attribute's value as a whole number."""
        found = re.match(r"\s*([+-]?\d{1,9})", self.attribute(name) or "") if self.attributes else None
        return int(found[1]) if found else default


class Styles:
    """What inline styles and simple rules of the page's style sheets say about an element's visibility."""

    def __init__(self, root: Node):
        self.rules: dict[str, dict[str, str]] = {}
        waiting = [root]
        while waiting:
            node = waiting.pop()
            if node.name == "style":
                self._read("".join(c for c in node.children if isinstance(c, str)))
            waiting += [c for c in reversed(node.children) if isinstance(c, Node)]

    def _read(self, sheet: str) -> None:
        for selectors, body in RULE.findall(NESTED_RULES.sub("", COMMENT.sub("", sheet))):
            found = self._declared(body)
            for selector in selectors.split(",") if found else ():
                if SIMPLE.fullmatch(selector.strip()):
                    self.rules.setdefault(selector.strip(), {}).update(found)

    @staticmethod
    def _declared(style: str) -> dict[str, str]:
        found = {"display": DISPLAY.findall(style), "visibility": VISIBILITY.findall(style)}
        return {name: values[-1].lower() for name, values in found.items() if values}

    def of(self, node: Node) -> dict[str, str]:
        """The element's ``display`` and ``visibility``, where they are set; its own style comes last."""
        if not node.attributes:
            return self.rules.get(node.name, {}) if self.rules else {}
        found: dict[str, str] = {}
        if self.rules:
            marks = [f".{c}" for c in (node.attribute("class") or "").split()] + [f"#{node.attribute('id')}"]
            for selector in (node.name, *(name + mark for mark in marks for name in ("", node.name))):
                found.update(self.rules.get(selector, {}))
        if node.attribute("hidden") is not None:
            found["display"] = "none"
        found.update(self._declared(node.attribute("style") or ""))
        return found

    def gone(self, node: Node) -> bool:
        """Whether an element takes no part in the page at all."""
        return node.name in HIDDEN or self.of(node).get("display") == "none"


def build_tree(page: str) -> Node:
    """The page's elements; text stands among the children as strings."""
    root = Node("html")
    stack, at = [root], 0

    def open_table() -> int:
        """The place of the innermost open table, or 0."""
        return next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name == "table"), 0)

    def add(child: Node | str) -> None:
        place = stack[-1]
        stray = child.strip() if isinstance(child, str) else child.name not in IN_TABLES
        if place.name in TABLE_PARTS and stray:
            if table := open_table():
                stack[table - 1].children.insert(-1, child)
                return
        place.children.append(child)

    def close(names: set[str], limits: set[str]) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].name in limits:
                return
            if stack[k].name in names:
                del stack[k:]
                return

    while at < len(page):
        found = TOKEN.match(page, at)
        at = found.end()
        end, start = found[1], found[2]
        if end:
            end = end.lower()
            # Inline end tags do not reach out of a table cell.
            close({end}, set() if end in BLOCKS or end in CLOSES else {"td", "th", "table"})
        elif start:
            name = start.lower()
            if name not in HOLDS.get(stack[-1].name, {name}):
                stack.pop()
            if name in CLOSES:
                names, limits = CLOSES[name]
                close(names, limits)
                if name == "tr":
                    close({"td", "th"}, {"table"})
            if name in BLOCKS:
                close({"p"}, P_LIMITS)
            if name in ("html", "body") and any(n.name == name for n in stack):
                continue
            if name in ("caption", "colgroup") and (table := open_table()):
                del stack[table + 1 :]
            elif name == "table" and stack[-1].name in TABLE_PARTS:
                # A table outside the cells of another one follows it.
                close({"table"}, set())
            elif name in ("td", "th") and stack[-1].name in TABLE_PARTS - {"tr"}:
                # Cells without a row get one, which their next row ends.
                row = Node("tr")
                add(row)
                stack.append(row)
            node = Node(name, found[3] or "")
            add(node)
            if name in RAW:
                stop = re.compile(f"</{name}(?=[\\s/>])", re.I).search(page, at)
                start, at = at, stop.start() if stop else len(page)
                node.children.append(page[start:at])
            elif name not in VOID and len(stack) < DEEPEST:
                stack.append(node)
        elif not found[0].startswith(("<!", "<?", "</")):
            if stack[-1].name in HOLDS and found[0].strip(" \t\n\r\f"):
                stack.pop()
            add(found[0])
    return root


class _Page:
    """Lines of text; knows whether a space, a line break or an empty line is due."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space = 0, False
        self.marked = False  # whether a list marker still waits for its text

    def text(self, text: str, kept: bool = False) -> None:
        if kept:
            if text:
                self._flush()
                self.parts.append(text)
            return
        words = SPACE.sub(" ", text)
        if words.startswith(" "):
            self.space = True
        if body := words.strip(" "):
            self._flush()
            self.parts.append(body)
            self.space = words.endswith(" ")

    def _flush(self) -> None:
        if self.parts:
            if self.breaks:
                self.parts.append("\n" * self.breaks)
            elif self.space:
                self.parts.append(" ")
        self.breaks, self.space, self.marked = 0, False, False

    def block(self, lines: int) -> None:
        """The start or end of a block; a list marker stays on one line with the block after it."""
        if not self.marked:
            self.breaks = max(self.breaks, lines)

    def marker(self, text: str) -> None:
        """A list marker, which its item's text follows."""
        self._flush()
        self.parts.append(text)
        self.marked = True

    def end_item(self) -> None:
        self.marked = False
        self.block(1)

    def line(self) -> None:
        """A forced line break."""
        self.breaks = min(self.breaks + 1, 2)


def _table_rows(node: Node, styles: Styles):
    for child in node.children:
        if isinstance(child, Node) and not styles.gone(child):
            if child.name == "tr":
                yield [c for c in child.children if isinstance(c, Node) and c.name in ("td", "th") and not styles.gone(c)]
            elif child.name in ("thead", "tbody", "tfoot"):
                yield from _table_rows(child, styles)


def _placed(rows: list[list[Node]], texts: list[list[str]]) -> list[list[tuple[int, int, list[str]]]]:
    """Each cell's first column, the column after it, and its lines."""
    above: dict[int, tuple[int, int]] = {}  # cells from earlier rows, by column: where they end, and rows left
    placed = []
    for row, shown in zip(rows, texts):
        column, cells = 0, []
        for cell, text in zip(row, shown):
            while column in above:
                column = above[column][0]
            end = column + min(max(cell.number("colspan", 1), 1), MOST_COLUMNS)
            cells.append((column, end, text.split("\n")))
            down = cell.number("rowspan", 1)
            if column < MOST_COLUMNS:
                above[column] = (end, down if 0 < down < MOST_ROWS else MOST_ROWS)
            column = end
        above = {start: (end, left - 1) for start, (end, left) in above.items() if left > 1}
        placed.append(cells)
    return placed


def _aligned(rows: list[list[tuple[int, int, list[str]]]]) -> str:
    """The lines of all rows, with cells that start in the same column below each other."""
    starts = sorted({start for row in rows for start, *_ in row})
    wide = sorted({(start, end, max(map(len, lines))) for row in rows for start, end, lines in row})
    # Where each column begins in a line: right of every cell that ends before it.
    at = [0] * (len(starts) + 1)
    k = 0
    for column, start in enumerate(starts):
        at[column] = max(at[column], at[column - 1] if column else 0)
        while k < len(wide) and wide[k][0] == start:
            after = bisect_left(starts, wide[k][1])
            at[after] = max(at[after], at[column] + (wide[k][2] + 2 if wide[k][2] else 0))
            k += 1
    begins = dict(zip(starts, at))
    shown = []
    for row in rows:
        for n in range(max((len(lines) for *_, lines in row), default=0)):
            line = ""
            for start, _, lines in row:
                if n < len(lines) and lines[n]:
                    line = line.ljust(begins[start]) + lines[n]
            shown.append(line.rstrip())
        if shown and not shown[-1]:
            shown.pop()
    return "\n".join(shown)


def _lays_out(node: Node, rows: list[list[Node]], texts: list[list[str]]) -> bool:
    """Whether a table arranges parts of a page, rather than data: it has running text or, without headings, paragraphs."""
    if (node.attribute("role") or "").lower() in ("presentation", "none"):
        return True
    titled = any(isinstance(c, Node) and c.name == "caption" for c in node.children) or any(c.name == "th" for row in rows for c in row)
    return any(
        not titled and "\n\n" in text or any(len(line) > LONGEST_CELL_LINE for line in text.split("\n"))
        for row in texts
        for text in row
    )


def _items(node: Node, styles: Styles) -> dict[int, str]:
    """The marker of each item of a list, by the item's identity."""
    items = [c for c in node.children if isinstance(c, Node) and c.name == "li" and not styles.gone(c)]
    markers, number = {}, node.number("start", 1)
    for item in items:
        number = item.number("value", number)
        markers[id(item)] = f"{number}. " if node.name == "ol" else "- "
        number += 1
    return markers


def _chosen(node: Node) -> list[Node]:
    """What a closed list of options shows: the chosen one, or else the first."""
    found, waiting = [], [node]
    while waiting:
        part = waiting.pop()
        if part.name == "option":
            found.append(part)
        waiting += [c for c in reversed(part.children) if isinstance(c, Node)]
    return ([o for o in found if o.attribute("selected") is not None] or found)[:1]


def render(root: Node, styles: Styles | None = None, seen: bool = True) -> str:
    """The visible text of an element; ``seen`` is the visibility that it inherits."""
    page = _Page()
    styles = styles or Styles(root)
    markers: dict[int, str] = {}

    def table(node: Node, rows: list[list[Node]], seen: bool) -> None:
        for caption in node.children:
            if isinstance(caption, Node) and caption.name == "caption":
                page.text(render(caption, styles, seen), kept=True)
                page.block(1)
        texts = [[render(cell, styles, seen) for cell in row] for row in rows]
        if not _lays_out(node, rows, texts):
            page.text(_aligned(_placed(rows, texts)), kept=True)
            return
        for text in (text for row in texts for text in row):
            lines = 2 if "\n" in text else 1
            page.block(lines)
            page.text(text, kept=True)
            page.block(lines)

    def show(node: Node | str, kept: bool, lists: int, seen: bool) -> None:
        """Write a node; ``kept`` keeps white space, ``lists`` counts the lists around the node."""
        if isinstance(node, str):
            if seen:
                page.text(unescape(node), kept)
            return
        style = styles.of(node)
        if node.name in HIDDEN or style.get("display") == "none":
            return
        seen = style.get("visibility", "visible" if seen else "hidden") == "visible"
        if node.name == "br":
            page.line()
        elif node.name == "img":
            page.text((node.attribute("alt") or "") if seen else "")
        elif node.name == "input":
            label = (node.attribute("type") or "").lower() in ("submit", "button", "reset") and seen
            page.text((node.attribute("value") or "") if label else "")
        elif node.name == "select":
            for option in _chosen(node):
                show(option, kept, lists, seen)
        elif node.name == "table" and any(rows := list(_table_rows(node, styles))):
            page.block(2)
            table(node, rows, seen)
            page.block(2)
        else:
            is_list = node.name in ("ol", "ul", "menu")
            # A list within a list follows its item without an empty line.
            lines = 1 if is_list and lists else 2 if node.name in SPACED else 1 if node.name in BLOCKS else 0
            page.block(lines)
            if is_list:
                markers.update(_items(node, styles))
            elif id(node) in markers and seen:
                page.marker("  " * (lists - 1) + markers[id(node)])
            for child in node.children:
                show(child, kept or node.name == "pre", lists + is_list, seen)
            if id(node) in markers:
                page.end_item()
            page.block(lines)

    seen = styles.of(root).get("visibility", "visible" if seen else "hidden") == "visible"
    for child in root.children:
        show(child, root.name == "pre", 0, seen)
    return "".join(page.parts).strip("\n")


def visible_text(html: Column) -> Column:
    """The rendered text of each page; empty for nulls and pages that show nothing."""

    def rendered(pages: pa.Array) -> pa.Array:
        return pa.array([render(build_tree(p.as_py() or "")) for p in pages], "string")

    rendered.__annotations__ = {}
    return F.arrow_udf(rendered, "string")(html)


def rendered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, with its layout."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", visible_text(F.col("html")).alias("text"))
