"""HTML pages to rows: cards of a collection page and every table of a page.

Pages are parsed inside tasks with the standard library's ``html.parser``
(``mapInPandas`` over a page table), one page per row, so the work spreads with
the pages.  The parser builds a small element tree with forgiving rules: an end
tag closes the nearest open element of that name and is ignored when none is
open, void elements never open, entities are decoded, and the content of
``script`` and ``style`` elements is plain text that never yields elements.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.strings import split_part
from quarry.workspace import ship_package

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class Element:
    """A parsed HTML element: tag, attributes, and children (elements and text)."""

    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: Element | None):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def iter(self):
        """This element and its descendant elements in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find_all(self, tag: str, **attrs):
        for el in self.iter():
            if el is not self and el.tag == tag and _attrs_match(el, attrs):
                yield el

    def find(self, tag: str, **attrs):
        return next(self.find_all(tag, **attrs), None)

    def text(self) -> str:
        parts: list[str] = []
        stack: list = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)


def _attrs_match(el: Element, attrs: dict[str, str]) -> bool:
    for name, want in attrs.items():
        name = name.rstrip("_")
        have = el.attrs.get(name)
        if have is None:
            return False
        if name == "class":
            if want not in have.split():
                return False
        elif have != want:
            return False
    return True


#: Open elements of a table that end where another one starts.
_CELLS = {"td", "th"}
_ENDED_BY = {"td": _CELLS, "th": _CELLS, "tr": _CELLS | {"tr"}}
_ENDED_BY |= dict.fromkeys(["thead", "tbody", "tfoot"], _CELLS | {"tr", "thead", "tbody", "tfoot"})


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = self.current
        while tag in _ENDED_BY and node is not None and node.tag != "table":
            if node.tag in _ENDED_BY[tag]:
                self.current = node.parent
            node = node.parent
        el = Element(tag, dict(attrs), self.current)
        self.current.children.append(el)
        if tag not in VOID:
            self.current = el

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(Element(tag, dict(attrs), self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html: str) -> Element:
    """The element tree of one page (an empty tree for empty text)."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def cards(html: str) -> list[tuple]:
    """(card_no, theme, url, img, alt) for each card of the first ``div#cards``."""
    root = parse(html)
    box = root.find("div", id="cards")
    if box is None:
        return []
    out = []
    for i, card in enumerate(box.find_all("div", class_="card")):
        h5, a, img = card.find("h5"), card.find("a"), card.find("img")
        out.append(
            (
                i,
                h5.text() if h5 is not None else None,
                a.attrs.get("href") if a is not None else None,
                img.attrs.get("src") if img is not None else None,
                img.attrs.get("alt") if img is not None else None,
            )
        )
    return out


def tables(html: str) -> list[tuple]:
    """(table_no, row_no, column, value) for every data cell of every table.

    The first row names the columns; cells beyond it have an empty name.
    """
    root = parse(html)
    out = []
    for t_no, table in enumerate(root.find_all("table")):
        rows = [[c.text().strip() for c in tr.iter() if c is not tr and c.tag in ("td", "th")] for tr in table.find_all("tr")]
        if not rows:
            continue
        for r_no, row in enumerate(rows[1:]):
            for i, value in enumerate(row):
                out.append((t_no, r_no, rows[0][i] if i < len(rows[0]) else "", value))
    return out


def extract_cards(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """One row per card: key, card_no, theme, url, img, lines, author.

    The image's alt text (``'N lines #Author'``) is split by Spark: lines is
    the part before the first ``' #'``, author the part after it (null when
    there is none).
    """
    ship_package(pages.sparkSession)
    key_type = dict(pages.dtypes)[key]
    schema = f"{key} {key_type}, card_no int, theme string, url string, img string, alt string"

    def run(batches):
        import pandas as pd

        cols = [key, "card_no", "theme", "url", "img", "alt"]
        for pdf in batches:
            rows = [(k, *c) for k, h in zip(pdf[key].tolist(), pdf[html].tolist()) for c in cards(h)]
            yield pd.DataFrame(rows, columns=cols)

    raw = pages.select(key, html).mapInPandas(run, schema)
    alt = F.col("alt")
    return raw.select(
        key, "card_no", "theme", "url", "img",
        split_part(alt, " #", 0).alias("lines"), split_part(alt, " #", 1).alias("author"),
    )


def extract_tables(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """One row per data cell: key, table_no, row_no, column, value."""
    ship_package(pages.sparkSession)
    key_type = dict(pages.dtypes)[key]
    schema = f"{key} {key_type}, table_no int, row_no int, column string, value string"

    def run(batches):
        import pandas as pd

        cols = [key, "table_no", "row_no", "column", "value"]
        for pdf in batches:
            rows = [(k, *c) for k, h in zip(pdf[key].tolist(), pdf[html].tolist()) for c in tables(h)]
            yield pd.DataFrame(rows, columns=cols)

    return pages.select(key, html).mapInPandas(run, schema)
