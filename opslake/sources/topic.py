"""Partitioned message log records: decoding and encoding keyed JSON values.

Records have the columns of a message-log source: ``topic, partition,
offset, timestamp, key BINARY, value BINARY``.  Decoding is a projection
(JSON parsed as a variant, fields read by path), so it runs the same on a
batch or a streaming DataFrame.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION = ["topic", "partition", "offset"]

# The value schema of a log record: path in the JSON object, Spark type and output column.
VALUE_SCHEMA = [
    ("timestamp", "string", "sent_text"),
    ("user_id", "bigint", "user_id"),
    ("event_type", "string", "event_type"),
    ("value", "double", "value"),
    ("metadata.source", "string", "source"),
    ("metadata.version", "string", "version"),
]
EVENT_COLUMNS = ["topic", "partition", "offset", "log_time", "key", "sent_at", "user_id",
                 "event_type", "value", "source", "version"]

# Accepted send-time texts: ISO-8601 with 'Z' or an offset, or a zone-less
# 'yyyy-MM-dd HH:mm:ss.SSS' read as UTC.
SENT_AT_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"
SENT_AT_PLAIN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"


class Decoded(NamedTuple):
    events: DataFrame
    quarantine: DataFrame
    deletes: DataFrame


def key_text(key: Column) -> Column:
    """UTF-8 text of a record key; empty bytes and NULL give NULL."""
    return F.when(key.isNotNull() & (F.octet_length(key) > 0), key.cast("string"))


def parse_sent_at(text: Column) -> Column:
    ok = text.rlike(SENT_AT_ISO) | text.rlike(SENT_AT_PLAIN)
    return F.when(ok, F.try_to_timestamp(text))


def _json_object(value: Column) -> Column:
    """A variant list whose first element is the one complete JSON object that ``value`` holds, or NULL."""
    text = F.try_validate_utf8(value.cast("string"))
    # In a list with a second element, so that text after the object breaks the list.
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))

    def first_alone(v: Column) -> Column:
        return F.when((F.try_variant_get(v, "$[1]", "int") == 0) & F.try_variant_get(v, "$[2]", "variant").isNull(), v)
    # Transformed, so that the text is parsed once; the object stays in its list, as taking it out would copy it.
    return F.when(value.cast("string").rlike(r"^[ \t\r\n]*\{"), F.transform(F.array(both), first_alone)[0])


def with_users(records: DataFrame, users: list[int]) -> DataFrame:
    """``records`` with the array ``users``: those of the given users to whom a
    record belongs, by its key ``user-<id>`` or by the user id in its value."""
    of_key = F.create_map(*[F.lit(x) for n in users for x in (f"user-{n}", n)]).cast("map<string,bigint>")
    by_value = F.try_variant_get("_v", "$[0].user_id", "bigint")
    named = F.array_compact(F.array(of_key[F.col("key").cast("string")], by_value))
    asked = F.array(*map(F.lit, users)).cast("array<bigint>")
    return (records.withColumn("_v", _json_object(F.col("value")))
            .withColumn("users", F.array_intersect(named, asked)).drop("_v"))


def typed_values(records: DataFrame) -> DataFrame:
    """Records that have a value, with its typed fields and whether it is an ``object``;
    the text itself stays, as ``raw``, only if it is none."""
    # Exploded, so that filters use the parsed value and don't parse the text again.
    parsed = records.filter(F.col("value").isNotNull()).select(
        *POSITION, "timestamp", "key", F.col("value").alias("_raw"),
        F.explode(F.array(_json_object(F.col("value")))).alias("_v"))
    is_obj = F.col("_v").isNotNull()
    return parsed.select(
        *POSITION, "timestamp", "key", is_obj.alias("object"), F.when(~is_obj, F.col("_raw")).alias("raw"),
        *[F.expr(f"try_variant_get(_v, '$[0].{path}', '{typ}')").alias(name) for path, typ, name in VALUE_SCHEMA])


def events_of(typed: DataFrame) -> DataFrame:
    """The events among typed values."""
    return typed.filter("object").select(
        *POSITION, F.col("timestamp").alias("log_time"), key_text(F.col("key")).alias("key"),
        parse_sent_at(F.col("sent_text")).alias("sent_at"), "user_id", "event_type", "value", "source", "version")


def undecodable(typed: DataFrame) -> DataFrame:
    """The typed values that hold no event, with their raw bytes and what is wrong."""
    return typed.filter(~F.col("object")).select(
        *POSITION, "timestamp", "key", F.col("raw").alias("value"),
        F.when(F.try_validate_utf8(F.col("raw").cast("string")).isNull(), "invalid utf-8")
         .otherwise("not a JSON object, truncated or with repeated field names").alias("error"))


def decode(records: DataFrame) -> Decoded:
    """Split records into typed events, undecodable records and deletes.

    A value must be valid UTF-8 holding one complete JSON object with no
    repeated field name at any level (strict variant parsing rejects those);
    anything else is quarantined with its position and raw bytes.  A NULL
    value is a delete.  Apply to positions already deduplicated.
    """
    typed = typed_values(records)
    deletes = records.filter(F.col("value").isNull()).select(*POSITION, "timestamp", "key")
    return Decoded(events_of(typed), undecodable(typed), deletes)


def positions_once(records: DataFrame) -> DataFrame:
    """Redelivered copies (same topic, partition, offset) once.

    Records are dealt by position first: copies are few, so looking for them
    before the shuffle as well would only sort all records twice.
    """
    return records.repartition(*POSITION).dropDuplicates(POSITION)


def encode(events: DataFrame) -> DataFrame:
    """Keyed JSON records ready to publish: key ``user-<id>``, value JSON.

    NULL fields are written as JSON null so a decode gives the same fields.
    """
    ts = F.date_format("sent_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    body = F.struct(ts.alias("timestamp"), F.col("user_id"), F.col("event_type"),
                    F.col("value"),
                    F.struct(F.col("source"), F.col("version")).alias("metadata"))
    value = F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")
    key = F.when(F.col("user_id").isNotNull(),
                 F.encode(F.concat(F.lit("user-"), F.col("user_id").cast("string")), "UTF-8"))
    return events.select(*POSITION, key.alias("key"), value.alias("value"))
