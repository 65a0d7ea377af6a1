"""Envelope flattening: defaults, headers, time, addresses, MIME walk and
body decoding. Envelopes here are made up for the test."""

import base64
import datetime as dt
import json
import tracemalloc

import pyarrow as pa

from mailsift import schemas
from mailsift.functions import envelope
from mailsift.operators import messages


def b64(text: str) -> str:
    return base64.urlsafe_b64encode(text.encode()).decode()


def part(mime, data=None, parts=None, as_json=False):
    p = {"mimeType": mime, "headers": [], "body": {"data": data}, "parts": parts or []}
    return json.dumps(p) if as_json else p


def envelopes(spark, rows):
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def payload(headers=None, mime="text/html", data=None, parts=None):
    return {
        "mimeType": mime,
        "headers": [{"name": n, "value": v} for n, v in (headers or [])],
        "body": {"data": data},
        "parts": parts,
    }


def test_bare_envelope_defaults(spark):
    env = envelopes(spark, [{"id": "m1", "threadId": None, "labelIds": None, "internalDate": None, "payload": None}])
    raw = messages.raw_flatten(messages.message_scan(env)).first()
    assert raw.received_at.astimezone(dt.timezone.utc) == dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    assert raw.subject == "(no subject)"
    assert raw.sender == "" and raw.html_body == ""
    assert raw.thread_id is None
    assert raw.labels == [] and raw.headers == {}
    assert raw.recipients.asDict() == {"to": "", "cc": "", "bcc": ""}
    stg = messages.staging_normalize(messages.message_scan(env)).first()
    assert stg.sender_name is None and stg.sender_email == ""
    assert stg.recipients_to == [] and stg.recipients_cc == []


def test_headers_time_and_addresses(spark):
    headers = [
        ("Subject", "a"),
        ("Subject", "b"),
        ("From", '"Lee, Sam" <Sam@example.com>'),
        ("To", '"A, B" <a@example.com>, c@example.com,'),
        ("CC", "x@example.com"),
    ]
    env = envelopes(
        spark,
        [{"id": "m1", "threadId": "t", "labelIds": ["INBOX"], "internalDate": "1772044800123", "payload": payload(headers)}],
    )
    scanned = messages.message_scan(env)
    raw = messages.raw_flatten(scanned).first()
    assert raw.subject == "b"
    assert raw.headers["CC"] == "x@example.com"
    assert raw.received_at.astimezone(dt.timezone.utc) == dt.datetime(2026, 2, 25, 18, 40, 0, 123000, tzinfo=dt.timezone.utc)
    stg = messages.staging_normalize(scanned).first()
    assert (stg.sender_name, stg.sender_email) == ("Lee, Sam", "Sam@example.com")
    assert stg.recipients_to == ["a@example.com", "c@example.com"]
    assert stg.recipients_cc == []
    occurrences = {r.name: r.occurrences for r in messages.header_map(env).collect()}
    assert occurrences["Subject"] == 2


def test_sender_forms(spark):
    forms = ["sam@example.com", "<sam@example.com>", "Sam <sam@example.com>", "=?UTF-8?B?U2Ft?= <s@x.example>", ""]
    rows = [
        {"id": f"m{i}", "threadId": None, "labelIds": [], "internalDate": "0", "payload": payload([("From", f)] if f else [])}
        for i, f in enumerate(forms)
    ]
    got = {r.message_id: (r.sender_name, r.sender_email) for r in messages.sender_split(envelopes(spark, rows)).collect()}
    assert got["m0"] == (None, "sam@example.com")
    assert got["m1"] == (None, "sam@example.com")
    assert got["m2"] == ("Sam", "sam@example.com")
    assert got["m3"] == ("=?UTF-8?B?U2Ft?=", "s@x.example")
    assert got["m4"] == (None, "")


def test_recipient_separators(spark):
    rows = [
        {"id": "m1", "threadId": None, "labelIds": [], "internalDate": "0",
         "payload": payload([("To", "a@x.example; b@x.example"), ("Cc", " , d@x.example,")])},
    ]
    r = messages.recipient_lists(envelopes(spark, rows)).first()
    assert r.recipients_to == ["a@x.example; b@x.example"]
    assert r.recipients_cc == ["d@x.example"]


def test_mime_walk_and_decoding(spark):
    nested = part(
        "multipart/mixed",
        parts=[
            part("multipart/alternative", parts=[part("text/plain", b64("P")), part("text/html", b64("A"))]),
            part("text/html", b64("B")),
        ],
        as_json=True,
    )
    html_without_data = [part("text/html", None, as_json=True), part("text/plain", b64("P"), as_json=True)]
    rows = [
        {"id": "m1", "threadId": None, "labelIds": [], "internalDate": "0", "payload": payload(mime="multipart/mixed", parts=[nested])},
        {"id": "m2", "threadId": None, "labelIds": [], "internalDate": "0", "payload": payload(mime="multipart/alternative", parts=html_without_data)},
        {"id": "m3", "threadId": None, "labelIds": [], "internalDate": "0", "payload": payload(data="Pj4-Pz8_")},
        {"id": "m4", "threadId": None, "labelIds": [], "internalDate": "0", "payload": payload(data="Yf9i")},
        {"id": "m5", "threadId": None, "labelIds": [], "internalDate": "0", "payload": payload(data="PGI*")},
    ]
    env = envelopes(spark, rows)
    bodies = {r.message_id: (r.body, r.source) for r in messages.body_select(env).collect()}
    assert bodies["m1"] == ("A", "html")
    assert bodies["m2"] == ("P", "plain")
    assert bodies["m3"] == (">>>???", "html")
    assert bodies["m4"] == ("a�b", "html")
    assert bodies["m5"] == ("", "none")
    decoded = {(r.message_id, r.path): (r.text, r.valid) for r in messages.body_decode(env).collect()}
    assert decoded[("m1", "0.0.1")] == ("A", True)
    assert decoded[("m1", "0.1")] == ("B", True)
    assert decoded[("m5", "")] == (None, False)


def test_rejects(spark):
    rows = [
        {"id": "a", "threadId": None, "labelIds": [], "internalDate": " 12 ", "payload": payload()},
        {"id": "b", "threadId": None, "labelIds": [], "internalDate": "1.7e12", "payload": payload()},
        {"id": "c", "threadId": None, "labelIds": [], "internalDate": "", "payload": payload()},
        {"id": "d", "threadId": None, "labelIds": [], "internalDate": "5", "payload": payload(parts=["not json"])},
        {"id": "e", "threadId": None, "labelIds": [], "internalDate": "-5", "payload": payload(parts=[part("text/plain", as_json=True)])},
    ]
    got = {r.message_id: (r.reject_reason, r.received_at) for r in messages.scan_summary(messages.message_scan(envelopes(spark, rows))).collect()}
    assert got["a"][0] is None and got["a"][1] is not None
    assert got["b"] == ("bad internalDate", None)
    assert got["c"] == ("bad internalDate", None)
    assert got["d"] == ("unreadable part", None)
    assert got["e"][0] is None


def test_duplicates(spark):
    p = payload([("Subject", "s")])
    rows = [
        {"id": "x", "threadId": "t", "labelIds": ["INBOX"], "internalDate": "1", "payload": p},
        {"id": "x", "threadId": "t", "labelIds": ["INBOX"], "internalDate": "1", "payload": p},
        {"id": "y", "threadId": "t", "labelIds": ["INBOX"], "internalDate": "1", "payload": p},
        {"id": "y", "threadId": "t", "labelIds": None, "internalDate": "1", "payload": p},
        {"id": "z", "threadId": "t", "labelIds": None, "internalDate": "1", "payload": p},
    ]
    got = {r.message_id: (r.copies, r.identical, r.label_sets) for r in messages.duplicate_deliveries(envelopes(spark, rows)).collect()}
    assert got == {"x": (2, True, 1), "y": (2, False, 2)}


def test_search_and_cap(spark):
    rows = [
        {"id": f"m{i}", "threadId": None, "labelIds": ["INBOX"] if i % 2 == 0 else ["SENT"], "internalDate": str(86_400_000 * i),
         "payload": payload([("From", f"u{i}@Example.com")], data=b64(f"Close Out {i}"))}
        for i in range(6)
    ]
    scanned = messages.message_scan(envelopes(spark, rows))
    hits = messages.message_search(scanned, keyword="close OUT", from_addr="example.COM", label="INBOX", after=dt.date(1970, 1, 2))
    assert sorted(r.message_id for r in hits.collect()) == ["m2", "m4"]
    capped = messages.result_cap(messages.message_search(scanned, label=None), 2).orderBy("rank").collect()
    assert [(r.message_id, r.rank) for r in capped] == [("m5", 1), ("m4", 2)]


def test_walking_parts_holds_few_bodies_at_once():
    # Bodies made up for the test: 2,000 of 20 kB each.
    payload = {"mimeType": "text/html", "body": {"data": "A" * 20_000}, "parts": None}
    batch = pa.array([payload] * 2_000)
    tracemalloc.start()
    try:
        walked = sum(len(nodes) for nodes in envelope._walk_all(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert walked == 2_000
    assert peak < 10_000_000
