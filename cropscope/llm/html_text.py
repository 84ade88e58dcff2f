"""Visible text of HTML pages, laid out as a browser would roughly show it.

A tolerant tree builder supplies the end tags that HTML lets authors leave out and ignores those that
match nothing. An element is rendered into its parent when it closes, so depth costs no recursion.
Scripts, styles, the head and hidden elements show nothing. Blocks start new lines, paragraphs
leave a blank line, list items get a marker, and the cells of a table line up in columns. A row
with a cell of several lines, as in tables used for layout, shows its cells one below the other. Every
option of a choice has its line, and so has every text of a drawing. Parts of a formula that stand
above or below each other are set apart by a space. Cells may span columns and rows. An element that is only invisible
keeps its place, and those within it can show again.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.llm.storage import prepare


_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))",
    re.S,
)
_ATTRIBUTE = re.compile(r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++)))?")
_REMARK = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style textarea title xmp iframe noembed noframes".split())
_UNSEEN = set("head script style title template noscript iframe noembed noframes object audio video canvas datalist".split())
_PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
_BLOCKS = _PARAGRAPHS | set(
    "html body address article aside details dialog dd div dt fieldset figcaption footer form header hgroup hr li legend main menu nav search section summary tr caption".split()
)
#: Drawings and formulas, with those of their elements that show nothing.
_FOREIGN = {
    "svg": set("defs symbol desc metadata clippath mask pattern marker".split()),
    "math": set("annotation annotation-xml".split()),
}
#: Elements of drawings and formulas that can hold HTML, and HTML elements that end a drawing or formula elsewhere.
_HOLDERS = set("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
_LEAVES = set(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
_STACKED = set("mfrac msub msup msubsup munder mover munderover mmultiscripts mroot mtable mtr".split())
_LINES = {"option": "select", "optgroup": "select", "text": "svg", "foreignobject": "svg"}
#: An opening tag on the left closes the nearest open element of the middle, unless one of the right is nearer.
_IMPLIED = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
    "td": ("td th", "table tr"), "th": ("td th", "table tr"), "option": ("option", "select"),
    "optgroup": ("optgroup", "select"),
    "thead": ("thead tbody tfoot caption", "table"), "tbody": ("thead tbody tfoot caption", "table"),
    "tfoot": ("thead tbody tfoot caption", "table"), "body": ("head", ""),
}
_IMPLIED_SETS = {k: (set(a.split()), set(b.split())) for k, (a, b) in _IMPLIED.items()}
_SCOPE = {"table", "td", "th", "caption", "html", "template"}
_NUMBER = re.compile(r"\s*\+?(\d{1,9})")
_LINE, _GAP = "\x01", "\x02"
_WIDEST = 40


@dataclass
class _Element:
    tag: str
    out: list[str]
    hidden: bool
    lists: int
    preformatted: bool
    invisible: bool = False
    span: tuple[int, int] = (1, 1)
    #: Rows of a table: column, number of columns and text of each cell; and the last row that a cell above covers, by column.
    rows: list[list[tuple[int, int, str]]] = field(default_factory=list)
    covered: dict[int, int] = field(default_factory=dict)
    number: int = 0

    def place(self, cell: str, span: tuple[int, int]) -> None:
        """Put a cell into the first free column of the table's last row."""
        self.rows = self.rows or [[]]
        row, last = self.rows[-1], len(self.rows) - 1
        column = row[-1][0] + row[-1][1] if row else 0
        while self.covered.get(column, -1) >= last:
            column += 1
        row.append((column, span[0], cell))
        if span[1] > 1:
            self.covered.update(dict.fromkeys(range(column, column + span[0]), last + span[1] - 1))


def _attributes(raw: str) -> dict[str, str]:
    """Values by name in lower case; of a repeated name, the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(raw):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def _shown(attributes: dict[str, str]) -> tuple[bool, str]:
    """Whether an element is shown at all, and the visibility that its own style sets."""
    if "hidden" not in attributes and "style" not in attributes:
        return True, ""
    style = {"display": "none" if "hidden" in attributes else ""}
    declared = [d.partition(":") for d in _REMARK.sub("", attributes.get("style", "")).lower().split(";")]
    for name, _, value in sorted(declared, key=lambda d: "!" in d[2]):  # important ones win over later ones
        style[name.strip()] = value.partition("!")[0].strip()
    return style["display"] != "none", style.get("visibility", "")


def _span(attributes: dict[str, str]) -> tuple[int, int]:
    """Columns and rows that a cell covers, within the limits of HTML; 0 rows mean all that follow."""
    columns, rows = (_NUMBER.match(attributes.get(name, "")) for name in ("colspan", "rowspan"))
    return min(max(int(columns[1]), 1), 1000) if columns else 1, min(int(rows[1]) or 65534, 65534) if rows else 1


def _laid_out(parts: list[str]) -> str:
    """Joined text, with runs of break marks turned into one line feed or one blank line."""
    text = re.sub(r"[ \x01\x02]*\x02[ \x01\x02]*", "\n\n", "".join(parts))
    text = re.sub(r"[ \x01]*\x01[ \x01]*", "\n", text)
    return re.sub(r"(?<=\S) {2,}(?=\S)", " ", text)


def _aligned(rows: list[list[tuple[int, int, str]]]) -> str:
    """Rows of cells with columns padded to a common width, up to ``_WIDEST`` characters.

    Cells of a row in which one has several lines follow each other as blocks. Cells over several columns
    widen none of them.
    """
    flat = [not any("\n" in cell for _, _, cell in row) for row in rows]
    widths: dict[int, int] = {}
    for row in (r for r, f in zip(rows, flat) if f):
        for column, span, cell in row:
            widths[column] = max(widths.get(column, 0), min(len(cell), _WIDEST) if span == 1 else 0)
    starts, at = {}, 0
    for column in sorted(widths):
        starts[column] = at
        at += widths[column] + 2
    lines = []
    for row, is_flat in zip(rows, flat):
        if not is_flat:
            lines.append(_GAP + _GAP.join(cell for _, _, cell in row if cell) + _GAP)
            continue
        line = ""
        for column, _, cell in row:
            if cell:
                line = (line and line + "\xa0\xa0").ljust(starts[column], "\xa0") + cell
        lines.append(line)
    return _LINE.join(lines)


class _Page:
    """The stack of open elements and the text rendered so far."""

    def __init__(self) -> None:
        self.open = [_Element("", [], False, 0, False)]
        self.count: Counter[str] = Counter()

    def text(self, raw: str) -> None:
        top = self.open[-1]
        if top.hidden or top.invisible or not raw or (self.count["svg"] and not self.count["text"] and not self.count["foreignobject"]):
            return
        value = unescape(raw).replace(_LINE, "").replace(_GAP, "")
        if top.preformatted:
            top.out.append(value.replace("\r\n", "\n").replace(" ", "\xa0").replace("\n", _LINE + "​"))
            return
        value = _SPACE.sub(" ", value)
        if top.out and top.out[-1].endswith((" ", _LINE, _GAP)):
            value = value.removeprefix(" ")
        top.out.append(value)

    def close(self, tags: set[str], until: set[str]) -> bool:
        """Close the nearest open element with one of ``tags`` and all within it, unless ``until`` is nearer."""
        if not any(self.count[t] for t in tags):
            return False
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                while len(self.open) > i:
                    self._finish(self.open.pop())
                return True
            if self.open[i].tag in until:
                return False
        return False

    def is_foreign(self) -> bool:
        """Whether the innermost content is that of a drawing or formula, where a slash can close a tag."""
        if not any(self.count[f] for f in _FOREIGN):
            return False
        return next(e.tag in _FOREIGN for e in reversed(self.open) if e.tag in _FOREIGN or e.tag in _HOLDERS)

    def _finish(self, e: _Element) -> None:
        parent = self.open[-1]
        self.count[e.tag] -= 1
        if e.hidden:
            return
        if e.tag in ("td", "th"):
            table = next((x for x in reversed(self.open) if x.tag == "table"), None)
            cell = _laid_out(e.out).strip(" \n")
            if "\n" not in cell:
                cell = " ".join(cell.split())
            if table is None:
                parent.out += [cell, " "]
            else:
                table.place(cell, e.span)
        elif e.tag == "table":
            rows = [r for r in e.rows if any(cell for _, _, cell in r)]
            parent.out += [_GAP, *e.out, _LINE, _aligned(rows) if rows else "", _GAP]
        elif e.tag in _BLOCKS:
            parent.out.append(_GAP if e.tag in _PARAGRAPHS and not (e.tag in ("ul", "ol") and e.lists > 1) else _LINE)
        elif e.tag in _LINES and self.count[_LINES[e.tag]]:
            parent.out.append(_LINE)

    def start(self, tag: str, raw: str) -> None:
        while tag in _LEAVES and self.close(set(_FOREIGN), _HOLDERS):
            pass
        if tag in _IMPLIED_SETS:
            self.close(*_IMPLIED_SETS[tag])
        if tag in _BLOCKS:
            self.close({"p"}, _SCOPE)
        top = self.open[-1]
        attributes = _attributes(raw) if raw else {}
        shown, visibility = _shown(attributes)
        hidden = top.hidden or tag in _UNSEEN or any(tag in unseen and self.count[f] for f, unseen in _FOREIGN.items()) or not shown
        invisible = visibility in ("hidden", "collapse") or (top.invisible and visibility not in ("visible", "initial"))
        if tag in _VOID:
            if not hidden and tag in ("br", "hr"):
                top.out.append(_LINE)
            return
        if top.tag in _STACKED and not hidden:
            top.out += [" "] if top.number else []
            top.number += 1
        own = not hidden and tag in ("td", "th", "table")
        e = _Element(tag, [] if own else top.out, hidden, top.lists + (tag in ("ul", "ol", "menu")), top.preformatted or tag == "pre", invisible)
        if tag in ("td", "th"):
            e.span = _span(attributes)
        if tag == "tr":
            table = next((x for x in reversed(self.open) if x.tag == "table"), None)
            if table is not None:
                table.rows.append([])
        elif not hidden and tag in _BLOCKS and not own:
            top.out.append(_GAP if tag in _PARAGRAPHS and not (tag in ("ul", "ol") and top.lists) else _LINE)
        elif not hidden and tag in _LINES and self.count[_LINES[tag]]:
            top.out.append(_LINE)
            if tag == "optgroup" and attributes.get("label") and not invisible:
                top.out += [_SPACE.sub(" ", attributes["label"]), _LINE]
        if tag == "li" and not hidden:
            holder = next((x for x in reversed(self.open) if x.tag in ("ul", "ol", "menu")), top)
            holder.number += 1
            if not invisible:
                top.out.append("\xa0" * 2 * max(top.lists - 1, 0) + (f"{holder.number}. " if holder.tag == "ol" else "- "))
        self.open.append(e)
        self.count[tag] += 1

    def finished(self) -> str:
        while len(self.open) > 1:
            self._finish(self.open.pop())
        text = _laid_out(self.open[0].out).replace("​", "").replace("\xa0", " ")
        return re.sub(r"\n{3,}", "\n\n", "\n".join(line.rstrip() for line in text.split("\n"))).strip("\n").rstrip()


def visible_text(html: str | None) -> str:
    """The text that a page shows; empty for a null or empty page."""
    page, at, html = _Page(), 0, html or ""
    while found := _TOKEN.search(html, at):
        page.text(html[at : found.start()])
        at, tag = found.end(), (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            if tag in ("br", "p") and not page.close({tag}, _SCOPE):
                page.start(tag, "")
            page.close({tag}, set() if tag in _SCOPE else {"table", "td", "th"} - {tag})
            continue
        raw = found["attributes"].rstrip(">")
        is_whole = raw.endswith("/") and tag not in _LEAVES and (tag in _FOREIGN or page.is_foreign())
        page.start(tag, raw)
        if is_whole:
            page.close({tag}, set())
        elif tag in _RAW:
            stop = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.I).search(html, at)
            page.text(html[at : stop.start() if stop else len(html)])
            at = stop.start() if stop else len(html)
    page.text(html[at:])
    return page.finished()


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the visible text of column ``html`` in column ``out``, replacing one of that name."""
    prepare(pages.sparkSession)

    @F.pandas_udf("string")
    def render(column: pd.Series) -> pd.Series:
        return pd.Series([visible_text(h) for h in column], dtype=object)

    return pages.withColumn(out, render(F.col(html)))
