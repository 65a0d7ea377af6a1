"""HTML-to-records extraction: package type, label/value fields, links and a
failure reason per email body.

One Arrow UDF reads each body into a table structure (``html_structure``);
everything else here is native Spark: header detection, title cleanup, label
pairing, the first-wins field map, link picking and error reasons. The
intermediate arrays are kept in one ``pkg`` struct so that each stage of the
extraction can also be listed on its own (cells, rows, labels, pairs).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift import rules
from mailsift.functions.html import html_structure
from mailsift.functions.text import inline_items, normalize_ws

_PAIR_TYPE = "array<struct<label:string,value:string,row_no:int,cell_no:int>>"


def _contains_any(text: Column, phrases) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(p) for p in phrases])


def clean_label(text: Column) -> Column:
    """Label of a label cell: trailing colons dropped, trimmed, and a capital
    letter split from the rest of its word (by a removed hidden span) rejoined."""
    label = F.trim(F.regexp_replace(text, ":+$", ""))
    return F.regexp_replace(label, r"(?U)\b([A-Z]) ([a-z])", "$1$2")


def title_from_node(node: Column) -> Column:
    """Package title from the header's text node: whitespace collapsed, upper
    case, a leading hex code removed, a split LANDLORD repaired."""
    t = F.upper(normalize_ws(node))
    t = F.regexp_replace(t, r"^[0-9A-F]{6,}\s+", "")
    t = F.when(t.startswith("NDLORD CLOSE OUT PACKAGE"), F.concat(F.lit("LA"), t)).otherwise(t)
    return F.when(t != "", t)


def with_package_parse(
    df: DataFrame,
    body_col: str = "html_body",
    phrases=rules.HEADER_PHRASES,
    stop_labels=rules.STOP_LABELS,
    header_max_chars: int = rules.HEADER_MAX_CHARS,
    hidden_style: str = rules.HIDDEN_SPAN_STYLE,
    download_marker: str = rules.DOWNLOAD_LINK_MARKER,
    project_marker: str = rules.PROJECT_LINK_MARKER,
) -> DataFrame:
    """Add a ``pkg`` struct with every extraction stage of ``body_col``.

    Fields of ``pkg``: cells (all th/td with cell_no, tag, text), header
    (the header cell), package_type, rows (package table rows and cells),
    labels (label cells with clean label and stop flag), pairs, fields,
    dropbox_url, swift_url, parse_error.
    """
    body = F.col(body_col)
    staged = df.withColumn("_doc", html_structure(body, hidden_style))
    doc = F.col("_doc")

    cells = F.transform(
        doc["cells"],
        lambda c, i: F.struct(
            (i + 1).alias("cell_no"),
            c["tag"].alias("tag"),
            normalize_ws(F.array_join(F.slice(doc["texts"], c["first_text"] + 1, c["n_texts"]), " ")).alias("text"),
            c["tbl"].alias("tbl"),
            c["first_text"].alias("first_text"),
            c["n_texts"].alias("n_texts"),
        ),
    )
    staged = staged.withColumn("_cells", cells)
    cells = F.col("_cells")

    def is_header(c: Column) -> Column:
        upper = F.upper(c["text"])
        return (
            (F.length(upper) >= 1)
            & (F.length(upper) <= header_max_chars)
            & ~upper.endswith(":")
            & _contains_any(upper, phrases)
        )

    header = F.get(F.filter(cells, is_header), 0)
    staged = staged.withColumn("_header", header)
    header = F.col("_header")

    nodes = F.slice(doc["texts"], header["first_text"] + 1, header["n_texts"])
    title_node = F.get(F.filter(nodes, lambda n: _contains_any(F.upper(n), phrases)), 0)
    package_type = F.when(header.isNotNull(), F.coalesce(title_from_node(title_node), F.lit("UNKNOWN")))

    table = F.element_at(doc["tables"], header["tbl"] + 1)
    table_rows = F.slice(doc["rows"], table["first_row"] + 1, table["n_rows"])
    rows = F.transform(
        table_rows,
        lambda r, ri: F.struct(
            (ri + 1).alias("row_no"),
            F.transform(
                r["cells"],
                lambda ci, k: F.struct(
                    (k + 1).alias("cell_no"),
                    F.get(cells, ci)["tag"].alias("tag"),
                    F.get(cells, ci)["text"].alias("text"),
                ),
            ).alias("cells"),
            F.slice(doc["hrefs"], r["first_href"] + 1, r["n_hrefs"]).alias("hrefs"),
        ),
    )
    staged = staged.withColumn("_rows", F.when(header["tbl"].isNotNull(), rows))
    rows = F.col("_rows")

    stops = F.array(*[F.lit(s) for s in stop_labels])

    def label_cells(r: Column) -> Column:
        n = F.size(r["cells"])
        return F.transform(
            r["cells"],
            lambda c, k: F.struct(
                r["row_no"].alias("row_no"),
                c["cell_no"].alias("cell_no"),
                c["text"].alias("raw_text"),
                (((c["tag"] == "th") | c["text"].endswith(":")) & (k + 1 < n)).alias("is_label"),
                clean_label(c["text"]).alias("label"),
                F.get(r["cells"], k + 1)["text"].alias("value"),
            ),
        )

    items = F.transform(
        rows,
        lambda r: F.transform(
            label_cells(r),
            lambda x: x.withField(
                "stop", (x["label"] == "") | F.array_contains(stops, F.upper(x["label"]))
            ),
        ),
    )
    staged = staged.withColumn("_items", items)
    items = F.col("_items")

    def pair_row(row_items: Column) -> Column:
        start = F.struct(F.lit(1).alias("next_free"), F.array().cast(_PAIR_TYPE).alias("pairs"))
        return F.aggregate(
            row_items,
            start,
            lambda acc, x: F.when(x["cell_no"] < acc["next_free"], acc)
            .when(
                x["is_label"] & ~x["stop"],
                F.struct(
                    (x["cell_no"] + 2).alias("next_free"),
                    F.concat(
                        acc["pairs"],
                        F.array(
                            F.struct(
                                x["label"].alias("label"),
                                x["value"].alias("value"),
                                x["row_no"].alias("row_no"),
                                x["cell_no"].alias("cell_no"),
                            )
                        ),
                    ).alias("pairs"),
                ),
            )
            .otherwise(acc),
        )["pairs"]

    pairs = F.transform(
        F.flatten(F.transform(items, pair_row)),
        lambda p, i: p.withField("pair_no", i + 1),
    )
    staged = staged.withColumn("_pairs", pairs)
    pairs = F.col("_pairs")

    labels = F.transform(pairs, lambda p: p["label"])
    first_pairs = F.filter(pairs, lambda p, i: F.array_position(labels, p["label"]) == i + 1)
    fields = F.map_from_entries(
        F.transform(first_pairs, lambda p: F.struct(p["label"].alias("key"), p["value"].alias("value")))
    )

    hrefs = F.transform(F.flatten(F.transform(rows, lambda r: r["hrefs"])), lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    download = F.get(F.filter(hrefs, lambda x: x["h"].contains(download_marker)), 0)
    project = F.get(
        F.filter(
            hrefs,
            lambda x: x["h"].contains(project_marker) & (download["i"].isNull() | (x["i"] != download["i"])),
        ),
        0,
    )

    parse_error = (
        F.when(body.isNull() | (body == ""), F.lit(rules.ERR_EMPTY_BODY))
        .when(header.isNull(), F.lit(rules.ERR_NO_HEADER))
        .when(header["tbl"].isNull(), F.lit(rules.ERR_NO_TABLE))
        .when(F.size(pairs) == 0, F.lit(rules.ERR_NO_PAIRS))
    )
    ok = parse_error.isNull()
    pkg = F.struct(
        cells.alias("cells"),
        header.alias("header"),
        F.when(body.isNotNull() & (body != ""), package_type).alias("package_type"),
        rows.alias("rows"),
        F.flatten(items).alias("labels"),
        pairs.alias("pairs"),
        F.when(ok, fields).alias("fields"),
        F.when(ok, download["h"]).alias("dropbox_url"),
        F.when(ok, project["h"]).alias("swift_url"),
        parse_error.alias("parse_error"),
        F.when(header.isNotNull() & header["tbl"].isNotNull(), F.struct(download["h"].alias("dropbox_url"), project["h"].alias("swift_url"))).alias("links"),
    )
    return staged.withColumn("pkg", pkg).drop("_doc", "_cells", "_header", "_rows", "_items", "_pairs")


def package_extract(stg: DataFrame, **rule_overrides) -> DataFrame:
    """Package type, fields, links and error reason of every staged body."""
    parsed = with_package_parse(stg.select("message_id", "html_body"), **rule_overrides)
    return parsed.select(
        "message_id",
        F.col("pkg.package_type").alias("package_type"),
        F.col("pkg.fields").alias("fields"),
        F.col("pkg.dropbox_url").alias("dropbox_url"),
        F.col("pkg.swift_url").alias("swift_url"),
        F.col("pkg.parse_error").alias("parse_error"),
    )


def visible_text(stg: DataFrame) -> DataFrame:
    """Every th/td cell of each body as a reader sees it (hidden spans gone)."""
    parsed = with_package_parse(stg.select("message_id", "html_body"))
    return inline_items(parsed, ["message_id"], F.col("pkg.cells")).select("message_id", "cell_no", "tag", "text")


def header_detect(stg: DataFrame) -> DataFrame:
    """The package header cell of each body (NULL when none)."""
    parsed = with_package_parse(stg.select("message_id", "html_body"))
    empty = F.col("html_body").isNull() | (F.col("html_body") == "")
    return parsed.select(
        "message_id",
        F.when(~empty, F.col("pkg.header.cell_no")).alias("header_cell_no"),
        F.when(~empty, F.col("pkg.header.text")).alias("header_text"),
    )


def title_normalize(stg: DataFrame) -> DataFrame:
    """Package title derived from each body's header cell."""
    parsed = with_package_parse(stg.select("message_id", "html_body"))
    return parsed.select("message_id", F.col("pkg.package_type").alias("package_type"))


def table_cells(stg: DataFrame) -> DataFrame:
    """Rows and direct cells of the package table around each header."""
    parsed = with_package_parse(stg.select("message_id", "html_body"))
    rows = inline_items(parsed, ["message_id"], F.col("pkg.rows"))
    return inline_items(rows, ["message_id", "row_no"], F.col("cells")).select(
        "message_id", "row_no", "cell_no", "tag", "text"
    )


def label_clean(stg: DataFrame) -> DataFrame:
    """Label cells of each package table with their cleaned label."""
    parsed = with_package_parse(stg.select("message_id", "html_body"))
    cells = inline_items(parsed, ["message_id"], F.col("pkg.labels"))
    return cells.filter("is_label").select("message_id", "row_no", "cell_no", "raw_text", "label", "stop")


def label_value_pairs(stg: DataFrame) -> DataFrame:
    """Label/value pairs of each package table, numbered in reading order."""
    parsed = with_package_parse(stg.select("message_id", "html_body"))
    return inline_items(parsed, ["message_id"], F.col("pkg.pairs")).select("message_id", "pair_no", "label", "value")


def field_map(stg: DataFrame) -> DataFrame:
    """First pair of each distinct label per email."""
    grouped = with_package_parse(stg.select("message_id", "html_body")).select(
        "message_id", F.col("pkg.pairs").alias("pairs")
    )
    labels = F.transform(F.col("pairs"), lambda p: p["label"])
    first = grouped.select(
        "message_id",
        F.filter(F.col("pairs"), lambda p, i: F.array_position(labels, p["label"]) == i + 1).alias("pairs"),
    )
    return inline_items(first, ["message_id"], F.col("pairs")).select(
        "message_id", F.col("label").alias("key"), "value", "pair_no"
    )


def link_pick(stg: DataFrame) -> DataFrame:
    """First download and project link of each package table.

    The links are listed as items: a filter on them would move below the steps
    of the extraction and find the header of every body a second time.
    """
    parsed = with_package_parse(stg.select("message_id", "html_body"))
    return inline_items(parsed, ["message_id"], F.array_compact(F.array("pkg.links")))


def parse_errors(stg: DataFrame) -> DataFrame:
    """Why extraction failed for each body (NULL on success)."""
    parsed = with_package_parse(stg.select("message_id", "html_body"))
    return parsed.select("message_id", F.col("pkg.parse_error").alias("parse_error"))


def reparse_preview(pkg: DataFrame, stg: DataFrame) -> DataFrame:
    """Differences between the stored parses and what the current rules extract.

    One row per message and item that differs: the package type, a link, the
    error reason or one key of the fields map. Values are compared exactly; a
    key without a value counts as absent. Messages not parsed yet give no row.
    Bodies are read where they lie, and only the extracted values are joined.
    """
    items = ("package_type", "dropbox_url", "swift_url", "parse_error")
    stored = pkg.select("message_id", F.struct(*items, "fields").alias("old"))
    both = package_extract(stg).select("message_id", F.struct(*items, "fields").alias("new")).join(stored, "message_id")

    def entry(item, key, old: Column, new: Column) -> Column:
        return F.struct(item.alias("item"), key.alias("key"), old.alias("stored"), new.alias("current"))

    def fields(side: str) -> Column:
        return F.coalesce(F.col(side)["fields"], F.create_map().cast("map<string,string>"))

    single = F.array(*[entry(F.lit(i), F.lit(""), F.col("old")[i], F.col("new")[i]) for i in items])
    by_key = F.map_zip_with(fields("old"), fields("new"), lambda k, a, b: F.struct(a.alias("old"), b.alias("new")))
    keyed = F.transform(F.map_entries(by_key), lambda e: entry(F.lit("field"), e["key"], e["value"]["old"], e["value"]["new"]))
    differing = F.filter(F.concat(single, keyed), lambda e: ~e["stored"].eqNullSafe(e["current"]))
    change = F.when(F.col("stored").isNull(), "added").when(F.col("current").isNull(), "removed").otherwise("changed")
    return inline_items(both, ["message_id"], differing).withColumn("change", change)
