"""Package extraction rules on small hand-written bodies."""

import pytest
from pyspark.sql import functions as F

from mailsift import rules
from mailsift.functions.html import read_html
from mailsift.operators import extract

BASE_ROWS = "<tr><th>Close Out Package Review</th></tr><tr><td>Site ID:</td><td>S1</td></tr>"


def base(extra_row: str = "", title: str = "Close Out Package Review") -> str:
    rows = BASE_ROWS.replace("Close Out Package Review", title)
    return f"<table>{rows}{extra_row}</table>"


def run(spark, bodies):
    df = spark.createDataFrame([(f"m{i}", b) for i, b in enumerate(bodies)], "message_id string, html_body string")
    out = extract.package_extract(df).orderBy("message_id").collect()
    return [r.asDict() for r in out]


def one(spark, body):
    return run(spark, [body])[0]


def test_base_document(spark):
    r = one(spark, base())
    assert r["package_type"] == "CLOSE OUT PACKAGE REVIEW"
    assert r["fields"] == {"Site ID": "S1"}
    assert r["dropbox_url"] is None and r["swift_url"] is None and r["parse_error"] is None


@pytest.mark.parametrize(
    "row, added",
    [
        ("<th>GC Name</th><td>Acme</td><td>CM Name::</td><td>Kim</td>", {"GC Name": "Acme", "CM Name": "Kim"}),
        ("<td>Site ID:</td><td>S2</td><td>SITE ID:</td><td></td>", {"SITE ID": ""}),
        (
            '<td>C<span style="font-size:0">ab12</span>onstruction Engineer:</td><td>X</td>',
            {"Construction Engineer": "X"},
        ),
        ("<td>Plan B notes:</td><td>a&nbsp; b</td>", {"Plan Bnotes": "a b"}),
        ("<td>Status:</td><td>Open</td><td>Last:</td>", {}),
        ("<th>Site Timelines</th><td>CX Start:</td><td>2/3/2026</td>", {"CX Start": "2/3/2026"}),
        ("<th>One</th><th>Two</th><th>Three</th>", {"One": "Two"}),
        (
            "<td>Outer:</td><td><table><tr><td>Inner:</td><td>v</td></tr></table></td>",
            {"Outer": "Inner: v", "Inner": "v"},
        ),
        (
            '<td>Size:</td><td><span style="font-size:0.9em">a</span><span style="font-size:1px">b</span></td>',
            {"Size": "b"},
        ),
    ],
)
def test_row_cases(spark, row, added):
    r = one(spark, base(f"<tr>{row}</tr>"))
    assert r["parse_error"] is None
    assert r["fields"] == {"Site ID": "S1", **added}


def test_title_cases(spark):
    bodies = [
        base(title="415ae6aa Live Review"),
        base(title='LA<span style="font-size:1pt">x</span>NDLORD CLOSE OUT PACKAGE'),
        base(title="CLOSE OUT <b>PACKAGE</b>"),
        base(title="X" * 63 + " CLOSE OUT PACKAGE"),  # 81 characters
        base(title="CLOSE OUT PACKAGE:"),
        base(title="48HR PACKAGE REVISION"),
    ]
    out = run(spark, bodies)
    assert out[0]["package_type"] == "LIVE REVIEW"
    assert out[1]["package_type"] == "LANDLORD CLOSE OUT PACKAGE"
    assert out[2]["package_type"] == "UNKNOWN" and out[2]["fields"] == {"Site ID": "S1"}
    assert out[2]["parse_error"] is None
    for r in out[3:]:
        assert r["parse_error"] == rules.ERR_NO_HEADER and r["package_type"] is None and r["fields"] is None


def test_second_table_and_links(spark):
    second = "<table><tr><th>CLOSE OUT PACKAGE REVIEW</th></tr><tr><td>Site ID:</td><td>Z</td></tr></table>"
    links = (
        '<tr><td>Links:</td><td><a href="https://dropbox.com/a">1</a> <a href="https://dropbox.com/b">2</a></td></tr>'
    )
    body = base(links) + second + '<a href="https://swiftprojects.io/p/1">p</a>'
    r = one(spark, body)
    assert r["fields"]["Site ID"] == "S1"
    assert r["dropbox_url"] == "https://dropbox.com/a"
    assert r["swift_url"] is None


@pytest.mark.parametrize(
    "body, error, ptype",
    [
        ("", rules.ERR_EMPTY_BODY, None),
        (None, rules.ERR_EMPTY_BODY, None),
        ("<p>Thanks for the close out package</p>", rules.ERR_NO_HEADER, None),
        ("<td>LIVE REVIEW</td>", rules.ERR_NO_TABLE, "LIVE REVIEW"),
        ("<table><tr><th>LIVE REVIEW</th></tr></table>", rules.ERR_NO_PAIRS, "LIVE REVIEW"),
    ],
)
def test_failures(spark, body, error, ptype):
    r = one(spark, body)
    assert r["parse_error"] == error
    assert r["package_type"] == ptype
    assert r["fields"] is None and r["dropbox_url"] is None and r["swift_url"] is None


def test_broken_markup_never_fails_the_job(spark):
    bodies = ["<table><tr><td>A:</td><td>1", "</td></tr></table><<>>&&#;", "<table><tr><th>LIVE REVIEW</th>" * 50]
    out = run(spark, bodies)
    assert len(out) == 3
    assert out[0]["parse_error"] == rules.ERR_NO_HEADER


def test_reader_tree_rules():
    import re

    hidden = re.compile(rules.HIDDEN_SPAN_STYLE)
    # A stray end tag is ignored, an unclosed span closes with its cell, void
    # tags hold nothing and comments split text nodes.
    doc = read_html(
        '<table><tr><td>a</b><span style="font-size:0">x<br>y</td><td>c<!-- z -->d</td></tr></table>', hidden
    )
    texts = doc["texts"]
    cells = doc["cells"]
    assert [texts[c["first_text"] : c["first_text"] + c["n_texts"]] for c in cells] == [["a"], ["c", "d"]]
    assert doc["rows"][0]["cells"] == [0, 1]
    assert doc["tables"] == [{"first_row": 0, "n_rows": 1}]


def test_stage_listings(spark):
    body = base('<tr><td>Plan B notes:</td><td>x</td><td>Status:</td><td>y</td></tr>')
    df = spark.createDataFrame([("m1", body)], "message_id string, html_body string")
    cells = extract.table_cells(df).orderBy("row_no", "cell_no").collect()
    assert [(c.row_no, c.cell_no, c.tag, c.text) for c in cells] == [
        (1, 1, "th", "Close Out Package Review"),
        (2, 1, "td", "Site ID:"),
        (2, 2, "td", "S1"),
        (3, 1, "td", "Plan B notes:"),
        (3, 2, "td", "x"),
        (3, 3, "td", "Status:"),
        (3, 4, "td", "y"),
    ]
    labels = {(r.row_no, r.cell_no): (r.label, r.stop) for r in extract.label_clean(df).collect()}
    assert labels[(3, 1)] == ("Plan Bnotes", False)
    assert labels[(3, 3)] == ("Status", True)
    pairs = [(p.pair_no, p.label, p.value) for p in extract.label_value_pairs(df).orderBy("pair_no").collect()]
    assert pairs == [(1, "Site ID", "S1"), (2, "Plan Bnotes", "x")]
    header = extract.header_detect(df).first()
    assert (header.header_cell_no, header.header_text) == (1, "Close Out Package Review")


def test_udf_runs_once_per_body(spark):
    df = spark.createDataFrame([("m1", base())], "message_id string, html_body string")
    plan = extract.package_extract(df).filter(F.col("parse_error").isNull())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_link_pick_finds_each_header_once(spark):
    # Mail bodies made up for the test.
    table = "<table><tr><th>LIVE REVIEW</th></tr><tr><td>Links:</td><td>{}</td></tr></table>"
    both = '<a href="https://swiftprojects.io/1">p</a><a href="https://www.dropbox.com/1">d</a><a href="https://www.dropbox.com/2">e</a>'
    bodies = [("both", table.format(both)), ("both", table.format(both)), ("none", table.format("")), ("no table", "<th>LIVE REVIEW</th>" + both)]
    rows = spark.createDataFrame([*bodies, ("no header", f"<td>{both}</td>"), ("empty", ""), ("null", None)], "message_id string, html_body string")
    found = extract.link_pick(rows)
    links = ("https://www.dropbox.com/1", "https://swiftprojects.io/1")
    assert sorted(map(tuple, found.collect())) == [("both", *links), ("both", *links), ("none", None, None)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LIVE REVIEW") == 1
