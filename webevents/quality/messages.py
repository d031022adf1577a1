"""Checks for issues that permissive parsing hides: malformed messages, schema drift, duplicates and offset gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    json_object_keys,
    length,
    lit,
    schema_of_variant,
    sha2,
    struct,
    try_parse_json,
    unhex,
    when,
)

from webevents.functions.measures import event_count, has_event_type
from webevents.operators.ingest import normalize_events, payload_text
from webevents.operators.ordering import with_slice, with_next_row
from webevents.schemas import (
    EVENT_SCHEMA,
    EVENT_TYPES,
    MESSAGE_SCHEMA,
    PAYLOAD_SCHEMA,
    PURCHASE,
)
from webevents.sinks.files import write_with_quarantine

OK = "ok"

OFFSETS_PER_SLICE = 1 << 16

# Maps variant types to JSON types. Any type not listed is a number.
JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def verdict() -> Column:
    """Return the first validation rule that a normalised message fails, or ``ok``."""
    revenue = col("revenue")
    is_time_missing = isnull("event_time_ts")
    is_valid_revenue = coalesce((revenue > 0) & (revenue < float("inf")), lit(False))
    return (
        when(coalesce(length("payload"), lit(0)) == 0, "no_payload")
        # A payload with an event time must be a JSON object, so only the few without one are parsed again.
        .when(
            is_time_missing & isnull(json_object_keys(payload_text())), "not_an_object"
        )
        .when(is_time_missing, "bad_time")
        .when(~col("event_type").isin(*EVENT_TYPES), "unknown_type")
        .when(coalesce("page", lit("")) == "", "no_page")
        .when(
            when(has_event_type(PURCHASE), ~is_valid_revenue).otherwise(
                revenue.isNotNull()
            ),
            "bad_revenue",
        )
        .when(col("latency_ms") < 0, "bad_latency")
        .otherwise(OK)
    )


def validate_messages(messages_df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write valid messages as typed events and quarantine the rest with their raw payload, position and verdict.

    Returns the valid and quarantine tables, both stored under the new directory ``path``.
    """
    validated_df = normalize_events(messages_df).withColumn("verdict", verdict())
    valid_cols = ["message_id", *EVENT_SCHEMA.names]
    quarantine_cols = [*MESSAGE_SCHEMA.names, "verdict"]
    return write_with_quarantine(
        validated_df, path, col("verdict") == OK, valid_cols, quarantine_cols
    )


def detect_schema_drift(messages_df: DataFrame) -> DataFrame:
    """List each top-level field and JSON type with its count, first and last occurrence, and presence in the schema."""
    payload_map = try_parse_json(payload_text()).try_cast("map<string, variant>")
    fields_df = messages_df.select("kafka_timestamp", explode(payload_map))
    stats_df = fields_df.groupBy(
        col("key").alias("field_name"), schema_of_variant("value").alias("kind")
    ).agg(
        event_count().alias("messages"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    type_cases = [
        when(col("kind").startswith(prefix), json_type)
        for prefix, json_type in JSON_TYPES.items()
    ]
    return stats_df.groupBy(
        "field_name", coalesce(*type_cases, lit("number")).alias("json_type")
    ).agg(
        col("field_name").isin(PAYLOAD_SCHEMA.names).alias("in_schema"),
        F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Return the earliest message per byte-identical payload, with its copy count. Null payloads are never duplicates.

    Messages are grouped by their SHA-256 digest to avoid shuffling the payloads.
    """
    dedup_keys = unhex(sha2("payload", 256)), when(isnull("payload"), col("message_id"))
    deduped_df = messages_df.groupBy(*dedup_keys).agg(
        F.min(struct("kafka_timestamp", "message_id")).alias("first"),
        event_count().alias("copies"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    return deduped_df.select(
        "first.message_id", "first.kafka_timestamp", "copies", "last_seen"
    )


def find_lost_offsets(messages_df: DataFrame) -> DataFrame:
    """Find the offset gaps within each topic partition, with the Kafka timestamps before and after each gap."""
    sliced_df = with_slice(messages_df, "topic_offset", OFFSETS_PER_SLICE)
    with_next_df = with_next_row(
        sliced_df,
        ["topic_partition"],
        ["topic_offset", "kafka_timestamp", "message_id"],
    )
    offset = col("topic_offset")
    next_offset = col("next.topic_offset")
    return with_next_df.filter(next_offset - offset > 1).select(
        "topic_partition",
        (offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - offset - 1).alias("missing"),
        col("kafka_timestamp").alias("time_before"),
        col("next.kafka_timestamp").alias("time_after"),
    )
