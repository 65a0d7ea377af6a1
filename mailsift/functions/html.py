"""Lenient HTML reading on executors: one Arrow UDF that turns each body into
the table structure the extraction jobs work on.

The UDF knows nothing about packages. It builds the element tree the way a
forgiving mail reader does (no implied end tags; an end tag closes up to its
nearest open match; stray end tags and void-element end tags are ignored;
entities are decoded; comments, scripts and styles are not text), drops hidden
spans with everything inside them, and reports in document order:

* ``texts``  every visible text node, stripped, empty ones left out;
* ``cells``  every ``th``/``td``: tag, its text nodes as a range of ``texts``,
  and the index of its nearest enclosing table;
* ``rows``   every ``tr``: the indexes of its direct ``th``/``td`` children and
  the ``href`` values of the links inside it, as a range of ``hrefs``;
* ``tables`` every ``table``: its descendant rows as a range of ``rows``.

Ranges keep the output linear in the size of the body even when layout
tables nest; the package rules (header phrases, labels, links) run afterwards
as native Spark expressions over this struct.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift import rules

# HTML elements that never have content (closed at their start tag).
VOID_ELEMENTS = frozenset(
    {
        "area", "base", "basefont", "bgsound", "br", "col", "command", "embed",
        "frame", "hr", "image", "img", "input", "isindex", "keygen", "link",
        "menuitem", "meta", "nextid", "param", "source", "spacer", "track", "wbr",
    }
)

# Elements whose character data is code, not readable text.
NON_TEXT_ELEMENTS = frozenset({"script", "style"})

HTML_DOC = T.StructType(
    [
        T.StructField("texts", T.ArrayType(T.StringType())),
        T.StructField(
            "cells",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("tag", T.StringType()),
                        T.StructField("first_text", T.IntegerType()),
                        T.StructField("n_texts", T.IntegerType()),
                        T.StructField("tbl", T.IntegerType()),
                    ]
                )
            ),
        ),
        T.StructField("hrefs", T.ArrayType(T.StringType())),
        T.StructField(
            "rows",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("cells", T.ArrayType(T.IntegerType())),
                        T.StructField("first_href", T.IntegerType()),
                        T.StructField("n_hrefs", T.IntegerType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "tables",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("first_row", T.IntegerType()),
                        T.StructField("n_rows", T.IntegerType()),
                    ]
                )
            ),
        ),
    ]
)


class _Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []


class _TreeReader(HTMLParser):
    """Builds a forgiving element tree; text runs between events stay apart."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Element(None, {})
        self.stack = [self.root]
        self.open_count = {}
        self.pending = []

    def _flush(self):
        if self.pending:
            text = "".join(self.pending)
            self.pending = []
            parent = self.stack[-1]
            if parent.tag not in NON_TEXT_ELEMENTS:
                parent.children.append(text)

    @staticmethod
    def _attrs(attrs):
        # Later duplicates replace earlier ones; a bare attribute is ''.
        return {k: ("" if v is None else v) for k, v in attrs}

    def handle_starttag(self, tag, attrs):
        self._flush()
        element = _Element(tag, self._attrs(attrs))
        self.stack[-1].children.append(element)
        if tag not in VOID_ELEMENTS:
            self.stack.append(element)
            self.open_count[tag] = self.open_count.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self._flush()
        self.stack[-1].children.append(_Element(tag, self._attrs(attrs)))

    def handle_endtag(self, tag):
        self._flush()
        if not self.open_count.get(tag):
            return
        while len(self.stack) > 1:
            element = self.stack.pop()
            self.open_count[element.tag] -= 1
            if element.tag == tag:
                break

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()
        if data.upper().startswith("CDATA["):
            self.stack[-1].children.append(data[len("CDATA["):])

    def close(self):
        super().close()
        self._flush()


def read_html(body: str, hidden_style: re.Pattern) -> dict:
    """Element tree of one body, flattened into the ranges of ``HTML_DOC``."""
    reader = _TreeReader()
    reader.feed(body)
    reader.close()

    texts, cells, hrefs, rows, tables = [], [], [], [], []
    open_tables = []
    # Iterative pre-order walk: (node, row index of a tr parent) or an exit marker.
    work = [(reader.root, None)]
    while work:
        node, parent_row = work.pop()
        if isinstance(node, str):
            text = node.strip()
            if text:
                texts.append(text)
            continue
        if isinstance(node, tuple):
            kind, index = node
            if kind == "cell":
                cells[index]["n_texts"] = len(texts) - cells[index]["first_text"]
            elif kind == "row":
                rows[index]["n_hrefs"] = len(hrefs) - rows[index]["first_href"]
            else:
                tables[index]["n_rows"] = len(rows) - tables[index]["first_row"]
                open_tables.pop()
            continue
        tag = node.tag
        if tag == "span" and hidden_style.search(node.attrs.get("style", "")):
            continue
        own_row = None
        if tag in ("th", "td"):
            index = len(cells)
            cells.append(
                {
                    "tag": tag,
                    "first_text": len(texts),
                    "n_texts": 0,
                    "tbl": open_tables[-1] if open_tables else None,
                }
            )
            if parent_row is not None:
                rows[parent_row]["cells"].append(index)
            work.append((("cell", index), None))
        elif tag == "tr":
            own_row = len(rows)
            rows.append({"cells": [], "first_href": len(hrefs), "n_hrefs": 0})
            work.append((("row", own_row), None))
        elif tag == "table":
            index = len(tables)
            tables.append({"first_row": len(rows), "n_rows": 0})
            open_tables.append(index)
            work.append((("table", index), None))
        elif tag == "a" and "href" in node.attrs:
            hrefs.append(node.attrs["href"])
        for child in reversed(node.children):
            work.append((child, own_row))
    return {"texts": texts, "cells": cells, "hrefs": hrefs, "rows": rows, "tables": tables}


_EMPTY_DOC = {"texts": [], "cells": [], "hrefs": [], "rows": [], "tables": []}


def _arrow_type():
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(HTML_DOC)


# Start of a th or td tag (or a longer tag name beginning so), any case. A
# body without one has no table cell, so no header cell either.
CELL_TAG_START = r"(?i)<t[hd]"


def html_structure(body: Column, hidden_style: str = rules.HIDDEN_SPAN_STYLE) -> Column:
    """``HTML_DOC`` of each body; NULL for a NULL body.

    A body the reader cannot handle yields an empty structure rather than a
    failed task, so it surfaces later as a parse error reason. Bodies without
    any th/td tag are answered with the empty structure on the JVM side: a
    regular expression finds them and they are sent to Python as '', not
    read. Every later stage starts from the header cell, so their results
    are the same as if they had been read.
    """
    pattern = re.compile(hidden_style)

    def read_batch(bodies: pa.Array) -> pa.Array:
        out = []
        for body in bodies.to_pylist():
            if body is None:
                out.append(None)
                continue
            if not body:
                out.append(_EMPTY_DOC)
                continue
            try:
                out.append(read_html(body, pattern))
            except Exception:
                out.append(_EMPTY_DOC)
        return pa.array(out, type=_arrow_type())

    reader = F.arrow_udf(read_batch, HTML_DOC).asNondeterministic()
    return reader(F.when(body.rlike(CELL_TAG_START), body).when(body.isNotNull(), F.lit("")))
