"""Parse message bytes into typed events and serialise them back. Every step is a projection, for batch or streaming.

Columns that a step does not use, such as a message's offset, pass through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline_outer,
    make_valid_utf8,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from webevents.functions.times import (
    format_iso_timestamp,
    micros,
    parse_iso_timestamp,
    shift_time,
)
from webevents.schemas import PAGE_VIEW, PAYLOAD_SCHEMA, TIME

PREVIEW_COLUMNS = (
    "event_ts",
    "user_id",
    "event_type",
    "page",
    "country",
    "browser",
    "campaign",
    "revenue",
)


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8 and therefore not JSON."""
    return try_validate_utf8(col("payload").cast("string"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode message payloads into ``json_str``, replacing invalid UTF-8 bytes with U+FFFD."""
    decoded_payload = make_valid_utf8(col("payload").cast("string"))
    return messages.select(
        "message_id", decoded_payload.alias("json_str"), "kafka_timestamp"
    )


def parse_events(messages: DataFrame, fields: StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Parse the payload's ``fields`` into columns without dropping any rows.

    An invalid value sets its field to null; a malformed message sets all fields to null.
    """
    # inline() blocks predicate pushdown, which would parse the JSON again for each filter.
    return messages.select("*", inline_outer(array(from_json(payload_text(), fields))))


def parse_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time_ts``, the parsed client timestamp, or null if it is missing or invalid."""
    return events.withColumn("event_time_ts", parse_iso_timestamp(col("event_time")))


def resolve_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_ts``, the event time used by all jobs: the client timestamp, falling back to the Kafka timestamp."""
    return events.withColumn("event_ts", coalesce("event_time_ts", "kafka_timestamp"))


def default_event_type(events: DataFrame) -> DataFrame:
    """Default a null event type to page view. Empty and unknown types are left unchanged."""
    return events.fillna({"event_type": PAGE_VIEW})


def normalize_events(
    messages: DataFrame, fields: StructType = PAYLOAD_SCHEMA
) -> DataFrame:
    """Convert each message to one event with a type and a timestamp. This feeds the archive and every result."""
    return (
        messages.transform(parse_events, fields)
        .transform(parse_event_time)
        .transform(resolve_event_time)
        .transform(default_event_type)
    )


def correct_clock_skew(events: DataFrame, tolerance: str = "5 minutes") -> DataFrame:
    """Reset ``event_ts`` to the Kafka timestamp if it is more than ``tolerance`` ahead, and set ``clock_corrected``.

    Without this, one client with a far-future clock advances the watermark past all valid events.
    """
    exceeds_tolerance = col("event_ts") > shift_time(
        "kafka_timestamp", micros(tolerance)
    )
    corrected_ts = when(exceeds_tolerance, col("kafka_timestamp")).otherwise(
        col("event_ts")
    )
    return events.withColumns(
        {"clock_corrected": exceeds_tolerance, "event_ts": corrected_ts}
    )


def filter_identified_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``user_id``. The empty string counts as a valid ID."""
    return events.filter(col("user_id").isNotNull())


def preview_events(events: DataFrame) -> DataFrame:
    """Select the eight preview columns used to spot-check parsing."""
    return events.select(*PREVIEW_COLUMNS)


def encode_events(events: DataFrame) -> DataFrame:
    """Replace the twelve event fields with ``payload``, a UTF-8 JSON object that includes null fields.

    ``event_time`` may be a string or a timestamp.
    """
    if events.schema["event_time"].dataType == TIME:
        events = events.withColumn("event_time", format_iso_timestamp("event_time"))
    payload_json = to_json(struct(*PAYLOAD_SCHEMA.names), {"ignoreNullFields": "false"})
    return events.withColumn("payload", payload_json.cast("binary")).drop(
        *PAYLOAD_SCHEMA.names
    )
