"""Explicit schemas for messages, events and results. The library never infers a schema from files."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()
DATE = DateType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by nullable ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGE_SCHEMA = schema(
    message_id=LONG,
    topic_partition=LONG,
    topic_offset=LONG,
    kafka_timestamp=TIME,
    payload=BinaryType(),
)

# Fields of the JSON payload, in the order that producers write them.
PAYLOAD_SCHEMA = schema(
    event_time=TEXT,
    user_id=TEXT,
    session_id=TEXT,
    event_type=TEXT,
    page=TEXT,
    referrer=TEXT,
    device=TEXT,
    browser=TEXT,
    country=TEXT,
    campaign=TEXT,
    latency_ms=LONG,
    revenue=DOUBLE,
)

# The event types that producers are expected to send.
PAGE_VIEW = "page_view"
CLICK = "click"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
EVENT_TYPES = (PAGE_VIEW, CLICK, ADD_TO_CART, PURCHASE)

# Sentinel ``campaign`` value that producers send for visits not attributed to a campaign.
NO_CAMPAIGN = "none"

EVENT_SCHEMA = schema(
    PAYLOAD_SCHEMA, kafka_timestamp=TIME, event_time_ts=TIME, event_ts=TIME
)
OUTBOX_EVENT_SCHEMA = schema(schema(event_time=TIME), PAYLOAD_SCHEMA[1:])

WINDOW_SCHEMA = schema(window_start=TIME, window_end=TIME)
PAGE_METRICS_SCHEMA = schema(
    WINDOW_SCHEMA,
    page=TEXT,
    pageviews=LONG,
    unique_users=LONG,
    unique_sessions=LONG,
    purchases=LONG,
    revenue=DOUBLE,
)
GEO_METRICS_SCHEMA = schema(WINDOW_SCHEMA, country=TEXT, browser=TEXT, events=LONG)
SESSIONS_SCHEMA = schema(
    user_id=TEXT,
    session_start=TIME,
    session_end=TIME,
    events_in_session=LONG,
    distinct_pages=LONG,
    session_revenue=DOUBLE,
)
