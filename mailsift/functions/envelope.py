"""Expressions over exported message envelopes: time, headers, MIME tree,
body decoding and address parsing. All but the walk through a MIME tree run
inside the JVM.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.functions.text import ASCII_SPACE, let

# Largest |epoch milliseconds| that a timestamp can hold.
_MAX_EPOCH_MS = 9_223_372_036_854_775

_INTEGER_TEXT = "^" + ASCII_SPACE + "*[+-]?[0-9]+" + ASCII_SPACE + "*$"


def received_integer(internal_date: Column) -> Column:
    """True when the epoch-ms text is NULL or an optionally signed integer
    (surrounding ASCII whitespace allowed)."""
    return internal_date.isNull() | internal_date.rlike(_INTEGER_TEXT)


def received_valid(internal_date: Column) -> Column:
    """True when the epoch-ms text is NULL or an integer that a timestamp can hold."""
    value = F.regexp_replace(internal_date, ASCII_SPACE, "").try_cast("long")
    in_range = value.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS)
    return internal_date.isNull() | (received_integer(internal_date) & F.coalesce(in_range, F.lit(False)))


def received_at(internal_date: Column) -> Column:
    """Receive instant from epoch-ms text; NULL text gives the 1970 epoch and
    any other non-integer text gives NULL."""
    value = F.regexp_replace(internal_date, ASCII_SPACE, "").try_cast("long")
    return (
        F.when(internal_date.isNull(), F.timestamp_millis(F.lit(0)))
        .when(received_valid(internal_date), F.timestamp_millis(value))
    )


def last_header(headers: Column, name: str) -> Column:
    """Value of the last header called exactly ``name``; NULL when absent."""
    return F.try_element_at(F.filter(headers, lambda h: h["name"] == F.lit(name)), F.lit(-1))["value"]


def header_entries(headers: Column) -> Column:
    """array<struct<name, value, occurrences>>: one entry per distinct name,
    the last duplicate's value winning, in order of first appearance."""
    names = F.array_distinct(F.filter(F.transform(headers, lambda h: h["name"]), lambda n: n.isNotNull()))
    return F.transform(
        F.coalesce(names, F.array().cast("array<string>")),
        lambda n: F.struct(
            n.alias("name"),
            F.try_element_at(F.filter(headers, lambda h: h["name"] == n), F.lit(-1))["value"].alias("value"),
            F.size(F.filter(headers, lambda h: h["name"] == n)).alias("occurrences"),
        ),
    )


def header_map(headers: Column) -> Column:
    """Header list as a map; the last duplicate of a name wins."""
    entries = header_entries(headers)
    return F.map_from_entries(F.transform(entries, lambda e: F.struct(e["name"].alias("key"), e["value"].alias("value"))))


def base64url_valid(data: Column) -> Column:
    """Whether text is well-formed base64 (URL-safe or standard alphabet) with
    correct padding."""
    return data.rlike("^[A-Za-z0-9+/_-]*={0,2}$") & (F.length(data) % 4 == 0)


def decode_base64url(data: Column) -> Column:
    """Decoded text of base64url data; invalid UTF-8 becomes U+FFFD and
    malformed base64 gives NULL."""
    raw = F.try_to_binary(F.translate(data, "-_", "+/"), F.lit("base64"))
    return F.when(base64url_valid(data), F.make_valid_utf8(raw.cast("string")))


# Halves of a character, which JSON can hold on their own but text can't.
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _text(value) -> str | None:
    """A part's value as text that can be stored; what is no text as JSON."""
    if value is None:
        return None
    return _LONE_SURROGATE.sub("\ufffd", value if isinstance(value, str) else json.dumps(value))


def _walk(payload: dict | None) -> list[dict]:
    """All parts of a payload in pre-order, whatever the depth."""
    nodes, waiting = [], [("", payload)]
    while waiting:
        path, part = waiting.pop()
        if isinstance(part, str):  # a child part arrives as JSON text
            try:
                part = json.loads(part)
            except (ValueError, RecursionError):  # no JSON, or nested too deeply to be read
                part = None
        part = part if isinstance(part, dict) else {}
        body = part.get("body")
        data = body.get("data") if isinstance(body, dict) else None
        nodes.append({"path": path, "mime_type": _text(part.get("mimeType")), "data": _text(data)})
        children = part.get("parts")
        prefix = f"{path}." if path else ""
        waiting += reversed([(f"{prefix}{i}", child) for i, child in enumerate(children if isinstance(children, list) else [])])
    return nodes


#: Payloads that are Python objects at the same time.
_AT_ONCE = 100


def _walk_all(payloads: Iterator[pa.Array]) -> Iterator[pa.Array]:
    text = pa.string()
    kind = pa.list_(pa.struct({"path": text, "mime_type": text, "data": text}))
    for batch in payloads:
        # A batch can hold thousands of bodies, which as Python objects take several times their size.
        for at in range(0, len(batch), _AT_ONCE):
            yield pa.array([_walk(payload) for payload in batch.slice(at, _AT_ONCE).to_pylist()], kind)


def mime_nodes(payload: Column) -> Column:
    """All MIME parts of a payload in pre-order as
    array<struct<path, mime_type, data>>.

    ``path`` is '' for the payload and the 0-based child indexes joined by
    '.' below it. Trees have any depth, which expressions can't follow, so an
    Arrow UDF walks them.
    """
    needed = F.struct(payload["mimeType"].alias("mimeType"), payload["body"].alias("body"), payload["parts"].alias("parts"))
    return F.arrow_udf(_walk_all, "array<struct<path:string,mime_type:string,data:string>>")(needed)


def select_body(nodes: Column) -> Column:
    """struct<body, source>: decoded text of the first text/html part with
    valid non-empty data, else of the first such text/plain part, else ''."""

    def first_of(all_nodes: Column, mime: str) -> Column:
        hits = F.filter(
            all_nodes,
            lambda n: (n["mime_type"] == F.lit(mime)) & (F.length(n["data"]) > 0) & base64url_valid(n["data"]),
        )
        return F.get(hits, 0)["data"]

    def choose(all_nodes: Column) -> Column:
        def from_data(data: Column) -> Column:
            return F.struct(
                F.coalesce(decode_base64url(data["html"]), decode_base64url(data["plain"]), F.lit("")).alias("body"),
                F.when(data["html"].isNotNull(), "html").when(data["plain"].isNotNull(), "plain").otherwise("none").alias("source"),
            )

        picked = F.struct(first_of(all_nodes, "text/html").alias("html"), first_of(all_nodes, "text/plain").alias("plain"))
        return let(picked, from_data)

    return let(nodes, choose)


def unfolded(header: Column) -> Column:
    """A header value without the line breaks that fold it; '' for NULL."""
    return F.regexp_replace(F.coalesce(header, F.lit("")), r"\r?\n(?=[ \t])", "")


def split_sender(from_header: Column) -> Column:
    """struct<sender_name, sender_email> of a From header.

    ``name <addr>`` gives both, with surrounding quotes and backslash escapes
    of the name undone; a bare or bracketed address gives a NULL name. An
    empty address falls back to the whole trimmed header.
    """
    header = unfolded(from_header)
    pattern = r"(?s)^(.*)<([^<>]*)>" + ASCII_SPACE + "*$"
    matched = header.rlike(pattern)
    name = F.trim(F.regexp_extract(header, pattern, 1))
    unquoted = F.when(name.rlike(r'(?s)^"(.*)"$'), F.regexp_extract(name, r'(?s)^"(.*)"$', 1)).otherwise(name)
    unescaped = F.trim(F.regexp_replace(unquoted, r"\\(.)", "$1"))
    addr = F.when(matched, F.trim(F.regexp_extract(header, pattern, 2))).otherwise(F.trim(header))
    return F.struct(
        F.when(matched & (unescaped != ""), unescaped).alias("sender_name"),
        F.when(addr != "", addr).otherwise(F.trim(header)).alias("sender_email"),
    )


# An element of an address list: quoted text, bracketed text and all else up to a comma.
_LIST_ELEMENT = r'(?s)((?:"(?:[^"\\]++|\\.)*+"|<[^<>]*+>|[^,"<]|["<])++)'
# The first bracketed text of an element; quoted text and lone brackets before it are passed over.
_BRACKETED = r'(?s)^(?:"(?:[^"\\]++|\\.)*+"|[^<"]|"|<(?![^<>]*>))*+<([^<>]*)>'


def address_list(header: Column) -> Column:
    """Addresses of a To/Cc header, in order, duplicates and case kept.

    Elements are split at commas outside quotes and brackets; an element's
    address is the text inside its angle brackets (those in quoted text before
    them don't count), else the element trimmed. Empty elements and empty addresses are
    dropped; ';' does not split.
    """

    def address(element: Column) -> Column:
        return F.when(element.rlike(_BRACKETED), F.trim(F.regexp_extract(element, _BRACKETED, 1))).otherwise(F.trim(element))

    elements = F.regexp_extract_all(unfolded(header), F.lit(_LIST_ELEMENT), F.lit(1))
    return F.filter(F.transform(elements, address), lambda a: a != "")
