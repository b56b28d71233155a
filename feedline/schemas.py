"""Schemas shared by every job: the topic envelope, the raw change event,
its flat archive form and the compact new-page form."""

from __future__ import annotations

from pyspark.sql import types as T

# A record of a topic as Spark's Kafka source delivers it (and as topics are
# landed in Parquet).
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

CHANGE_TOPIC = "change-feed"
NEW_PAGE_TOPIC = "new-pages"

_META = T.StructType(
    [
        T.StructField("uri", T.StringType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("dt", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("stream", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.LongType()),
        T.StructField("offset", T.LongType()),
    ]
)

_OLD_NEW = T.StructType([T.StructField("new", T.LongType()), T.StructField("old", T.LongType())])

# The raw change event. Identifiers, lengths and revisions exceed 32 bits, so
# they are longs; `timestamp` is epoch seconds or ISO text, so it is read as
# text and interpreted later. Log events also carry log_type and log_action.
RAW_CHANGE = T.StructType(
    [
        T.StructField("$schema", T.StringType()),
        T.StructField("meta", _META),
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("namespace", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("bot", T.BooleanType()),
        T.StructField("minor", T.BooleanType()),
        T.StructField("patrolled", T.BooleanType()),
        T.StructField("length", _OLD_NEW),
        T.StructField("revision", _OLD_NEW),
        T.StructField("server_url", T.StringType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("server_script_path", T.StringType()),
        T.StructField("wiki", T.StringType()),
        T.StructField("parsedcomment", T.StringType()),
        T.StructField("log_type", T.StringType()),
        T.StructField("log_action", T.StringType()),
    ]
)

# Top-level and meta fields the archive declares; everything else in a
# payload is schema drift.
DECLARED_FIELDS = [
    "$schema", "meta", "id", "type", "namespace", "title", "comment", "timestamp", "user",
    "bot", "minor", "patrolled", "length", "revision", "server_url", "server_name",
    "server_script_path", "wiki", "parsedcomment",
]
DECLARED_META_FIELDS = ["uri", "request_id", "id", "dt", "domain", "stream", "topic", "partition", "offset"]

# The 32 archive columns in output order, with their types.
ARCHIVE = T.StructType(
    [
        T.StructField("event_key", T.StringType()),
        T.StructField("event_topic", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("bot", T.BooleanType()),
        T.StructField("comment", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("length_new", T.LongType()),
        T.StructField("length_old", T.LongType()),
        T.StructField("minor", T.BooleanType()),
        T.StructField("namespace", T.IntegerType()),
        T.StructField("parsedcomment", T.StringType()),
        T.StructField("patrolled", T.BooleanType()),
        T.StructField("revision_new", T.LongType()),
        T.StructField("revision_old", T.LongType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("server_script_path", T.StringType()),
        T.StructField("server_url", T.StringType()),
        T.StructField("change_timestamp", T.TimestampType()),
        T.StructField("change_timestamp_date", T.DateType()),
        T.StructField("title", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("wiki", T.StringType()),
        T.StructField("meta_domain", T.StringType()),
        T.StructField("meta_dt", T.StringType()),
        T.StructField("meta_id", T.StringType()),
        T.StructField("meta_offset", T.LongType()),
        T.StructField("meta_partition", T.LongType()),
        T.StructField("meta_request_id", T.StringType()),
        T.StructField("meta_stream", T.StringType()),
        T.StructField("meta_topic", T.StringType()),
        T.StructField("meta_uri", T.StringType()),
    ]
)
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE.fields]
ARCHIVE_PARTITIONS = ["change_timestamp_date", "server_name"]

# The archive read schema with the partition columns last and in the order of
# the folders, as Spark's file source lays them out; select ARCHIVE_COLUMNS afterwards.
ARCHIVE_READ = T.StructType(
    [f for f in ARCHIVE.fields if f.name not in ARCHIVE_PARTITIONS]
    + [ARCHIVE[name] for name in ARCHIVE_PARTITIONS]
)

# The compact new-page event, in wire and table order.
COMPACT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("domain", T.StringType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("new_length", T.LongType()),
    ]
)
COMPACT_COLUMNS = [f.name for f in COMPACT.fields]

# A landed capture frame.
FRAME = T.StructType(
    [
        T.StructField("capture_file", T.StringType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("frame_text", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

PAGE_ROW = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("domain", T.StringType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("new_length", T.LongType()),
    ]
)
