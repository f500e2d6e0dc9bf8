"""Record layouts and fixed vocabularies of the colour-event workload."""

from __future__ import annotations

from pyspark.sql import types as T

# The colours the ingest endpoint assigns, in the order it lists them.
COLORS = ["red", "orange", "yellow", "green", "blue", "indigo", "violet"]

# The sources the ingest endpoint accepts.
SOURCES = ["mobile", "site"]

# The four fields of an event document.
EVENT_FIELDS = ["user_id", "color", "source", "created"]

# Natural key of an enriched event.
EVENT_KEY = ["user_id", "color", "source", "created"]

# Job tags written to the analytics table's event_source column.
TAG_BATCH_FILE = "BATCH_FILE"
TAG_BATCH_INDEX = "BATCH_ES"
TAG_BATCH_SQL = "BATCH_SQL"
TAG_STREAM = "STREAM"
TAG_STREAM_SQL = "STREAM_SQL"

# Rejection reasons of event lines, in the order they are checked.
REASON_BLANK = "blank"
REASON_MALFORMED = "malformed_json"
REASON_MISSING = "missing_field"
REASON_BAD_TYPE = "bad_type"
REASON_BAD_TIMESTAMP = "bad_timestamp"
REASON_UNKNOWN_USER = "unknown_user"
REASON_INCOMPLETE_USER = "incomplete_user"
LINE_REASONS = [
    REASON_BLANK,
    REASON_MALFORMED,
    REASON_MISSING,
    REASON_BAD_TYPE,
    REASON_BAD_TIMESTAMP,
    REASON_UNKNOWN_USER,
    REASON_INCOMPLETE_USER,
]

# Rejection reasons of ingest requests, in the order they are checked.
REQUEST_MISSING = "source or user id error"
REQUEST_BAD_SOURCE = "source error"
REQUEST_UNKNOWN_USER = "user not found"

# The analytics table, in its column order. Every column is required.
OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), False),
        T.StructField("event_timestamp", T.TimestampType(), False),
        T.StructField("event_processed_at", T.TimestampType(), False),
        T.StructField("event_source", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("email", T.StringType(), False),
        T.StructField("country", T.StringType(), False),
        T.StructField("color", T.StringType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("created", T.TimestampType(), False),
        T.StructField("user_id", T.LongType(), False),
    ]
)
OUTPUT_COLUMNS = [f.name for f in OUTPUT_SCHEMA.fields]

# The user dimension as stored.
USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("create_date", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
    ]
)

# Landed stream messages.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType(), False),
        T.StructField("publish_time", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("value", T.StringType(), False),
    ]
)

# Colour ingest requests.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("source", T.StringType(), True),
        T.StructField("id", T.StringType(), True),
    ]
)

# Field types the event index declares for its documents.
INDEX_MAPPING = {
    "mappings": {
        "event": {
            "properties": {
                "created": {"format": "strict_date_optional_time||epoch_millis", "type": "date"},
                "user_id": {"type": "keyword"},
                "source": {"type": "text"},
                "color": {"type": "text"},
            },
            "_all": {"enabled": False},
        }
    }
}
