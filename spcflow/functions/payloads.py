"""JSON payload schemas and parsing of telemetry and sensor-reading messages.

Parsing is Spark's ``from_json`` with a declared schema, which already gives the rules the jobs
need: field names are case-sensitive, extra fields are ignored, a repeated field keeps its last
value, malformed text / arrays / ``null`` / empty payloads give null fields without dropping the
message, a JSON number in a string field becomes its decimal text, a numeric timestamp is epoch
seconds, and ISO times with any offset become UTC instants with microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Flow A: one telemetry reading per message.
TELEMETRY_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.DoubleType()),
])

# Flow B: one sensor reading per message.
READING_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("reading", T.DoubleType()),
    T.StructField("metric_type", T.StringType()),
])

# Zone-less times are read as UTC, whatever the session time zone.
JSON_READ_OPTIONS = {"timeZone": "UTC", "allowSingleQuotes": "false"}


def parse_json(text: Column, schema: T.StructType) -> Column:
    """Parse JSON text into a struct of ``schema``; bad input gives null fields.

    The parser stops at the end of the first value. Parsed as a field of an enclosing object, text
    that goes on after its value is malformed, as it should be.
    """
    return F.from_json(enclosed(text), T.StructType([T.StructField("v", schema)]),
                       JSON_READ_OPTIONS).getField("v")


def enclosed(text: Column) -> Column:
    """JSON text as field ``v`` of an object."""
    return F.concat(F.lit('{"v":'), text, F.lit("}"))


def finite_or_null(value: Column) -> Column:
    """NaN and infinite doubles become null; finite values pass unchanged."""
    return F.when(F.isnan(value) | (F.abs(value) == F.lit(float("inf"))), F.lit(None)
                  ).otherwise(value)


def is_finite(value: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def event_time(payload: Column, parsed: Column) -> Column:
    """The parsed time, mended where the parser errs: a time of day without a date is null rather
    than today's, and epoch seconds may have a fraction. Only such payloads are looked at again."""
    def field(kind: str) -> Column:
        return F.try_variant_get(F.try_parse_json(payload), "$.timestamp", kind)

    dateless = r"\s*T?\d{1,2}:"
    return (F.when(payload.rlike(rf'"timestamp"\s*:\s*"{dateless}')
                   & F.coalesce(field("string").rlike(f"^{dateless}"), F.lit(False)), F.lit(None))
            .when(parsed.isNull() & payload.rlike(r'"timestamp"\s*:\s*-?\d'),
                  F.timestamp_seconds(field("decimal(20,6)")))
            .otherwise(parsed))


def unquoted_infinity(payload: Column, parsed: Column) -> Column:
    """The parsed number, null if it was the text "Infinity": strict JSON has no infinite number,
    so one found there was quoted."""
    return F.when((F.abs(parsed) == F.lit(float("inf"))) & F.try_parse_json(payload).isNotNull(),
                  F.lit(None)).otherwise(parsed)


def parsed_once(text: Column, schema: T.StructType) -> Column:
    """A generator yielding one row with the parsed struct in column ``data``.

    Parsing is the costly step. Selecting ``from_json`` as a plain column lets the optimizer
    push later filters on its fields (null checks, validation) below the projection, copying
    the parse into each predicate, so a payload would be parsed several times. A filter on a
    generator's output stays above the generator, so the payload is parsed exactly once.
    """
    return F.inline(F.array(F.struct(parse_json(text, schema).alias("data"))))


def land_telemetry(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed telemetry rows, one per message row, keeping the raw text and broker metadata.

    Columns: partition, offset, received_at, message_key, json_payload, timestamp, device_id,
    metric_name, metric_value, then any ``keep`` columns passed through. Non-finite values
    count as null. Text is kept exactly.
    """
    payload = F.col("value").cast("string")
    return messages.select(
        *keep,
        "partition",
        "offset",
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("message_key"),
        payload.alias("json_payload"),
        parsed_once(payload, TELEMETRY_SCHEMA),
    ).select(
        "partition", "offset", "received_at", "message_key", "json_payload",
        event_time(F.col("json_payload"), F.col("data.timestamp")).alias("timestamp"),
        F.col("data.device_id").alias("device_id"),
        F.col("data.metric_name").alias("metric_name"),
        finite_or_null(F.col("data.metric_value")).alias("metric_value"),
        *keep,
    )


def land_readings(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed sensor readings, one per message row, keeping the raw text and broker time.

    Columns: partition, offset, sensor_id, timestamp, reading, metric_type, json_payload,
    kafka_received_at. A quoted reading is null except the text "NaN", which stays NaN here;
    finiteness is checked by the validation step. Any ``keep`` columns are passed through.
    """
    payload = F.col("value").cast("string")
    return messages.select(
        *keep,
        "partition",
        "offset",
        parsed_once(payload, READING_SCHEMA),
        payload.alias("json_payload"),
        F.col("timestamp").alias("kafka_received_at"),
    ).select(
        "partition", "offset",
        F.col("data.sensor_id").alias("sensor_id"),
        event_time(F.col("json_payload"), F.col("data.timestamp")).alias("timestamp"),
        unquoted_infinity(F.col("json_payload"), F.col("data.reading")).alias("reading"),
        F.col("data.metric_type").alias("metric_type"),
        "json_payload", "kafka_received_at",
        *keep,
    )
