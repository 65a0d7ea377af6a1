"""Declared schemas of the mailbox export and the stored layers.

Sources are always read with these schemas, never inferred, so a malformed
file cannot silently change a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

HEADER = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])

# One MIME part. Child parts stay JSON text so a tree of any depth fits one
# fixed schema; they are expanded level by level where needed.
PART = T.StructType(
    [
        T.StructField("mimeType", T.StringType()),
        T.StructField("headers", T.ArrayType(HEADER)),
        T.StructField("body", T.StructType([T.StructField("data", T.StringType())])),
        T.StructField("parts", T.ArrayType(T.StringType())),
    ]
)

ENVELOPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("threadId", T.StringType()),
        T.StructField("labelIds", T.ArrayType(T.StringType())),
        T.StructField("internalDate", T.StringType()),
        T.StructField("payload", PART),
    ]
)

RECIPIENTS = T.StructType(
    [
        T.StructField("to", T.StringType()),
        T.StructField("cc", T.StringType()),
        T.StructField("bcc", T.StringType()),
    ]
)

RAW_EMAILS = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("thread_id", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("recipients", RECIPIENTS),
        T.StructField("subject", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("html_body", T.StringType()),
        T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

STG_EMAILS = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("thread_id", T.StringType()),
        T.StructField("sender_email", T.StringType()),
        T.StructField("sender_name", T.StringType()),
        T.StructField("recipients_to", T.ArrayType(T.StringType())),
        T.StructField("recipients_cc", T.ArrayType(T.StringType())),
        T.StructField("subject", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("html_body", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

STG_PACKAGE_EMAILS = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("package_type", T.StringType()),
        T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
        T.StructField("dropbox_url", T.StringType()),
        T.StructField("swift_url", T.StringType()),
        T.StructField("parse_error", T.StringType()),
        T.StructField("parsed_at", T.TimestampType()),
    ]
)

LAYERS = {
    "raw_emails": RAW_EMAILS,
    "stg_emails": STG_EMAILS,
    "stg_package_emails": STG_PACKAGE_EMAILS,
}

RAW_COLUMNS = RAW_EMAILS.fieldNames()
STG_COLUMNS = STG_EMAILS.fieldNames()
PACKAGE_COLUMNS = STG_PACKAGE_EMAILS.fieldNames()
