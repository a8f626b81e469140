"""Explicit schemas for all job inputs. Schema inference is never used."""

TOPIC_NAME = "bus_raw_events"

TOPIC_RECORD_SCHEMA = """
    msg_offset bigint, msg_partition int, topic string, msg_ts timestamp,
    msg_key binary, msg_value binary
"""

# Fields of a vehicle's JSON payload, in the order they are serialized.
PAYLOAD_FIELDS = {
    "event_id": "string",
    "bus_id": "int",
    "driver_id": "int",
    "next_station": "int",
    "timestamp": "string",
    "lat": "double",
    "lon": "double",
    "speed_kmh": "double",
    "acceleration_ms2": "double",
    "ingestion_ts": "string",
}

SILVER_EVENT_SCHEMA = """
    event_id string, bus_id bigint, driver_id bigint, next_station bigint,
    lat double, lon double, speed_kmh double, acceleration_ms2 double,
    ingestion_ts timestamp, event_ts timestamp, processed_at timestamp, source_topic string
"""

# A silver table built from the topic also stores each event's source partition and offset.
SILVER_WITH_ORIGIN_SCHEMA = (
    f"{SILVER_EVENT_SCHEMA}, msg_partition int, msg_offset bigint"
)

STATUS_SCHEMA = """
    bus_id bigint, event_ts timestamp, driver_id bigint,
    lat float, lon float, speed_kmh float, acceleration_ms2 float, event_type string
"""

STATION_SCHEMA = """
    station_no bigint, name string, lat double, lon double,
    previous array<struct<lat: double, lon: double>>,
    max_speed double, route_id string, zone_id string
"""

ROUTE_DOCUMENT_SCHEMA = "doc_id bigint, saved_at timestamp, doc_text string"

# The unique key of a topic record, and the sort columns that define a total arrival order.
RECORD_KEY = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_ts", *RECORD_KEY)

MEASUREMENT_COLUMNS = ("lat", "lon", "speed_kmh", "acceleration_ms2")

EVENT_COLUMNS = (
    "event_id",
    "bus_id",
    "driver_id",
    "next_station",
    *MEASUREMENT_COLUMNS,
    "ingestion_ts",
    "event_ts",
)

STATUS_KEY = ("bus_id", "event_ts")
STATUS_COLUMNS = (*STATUS_KEY, "driver_id", *MEASUREMENT_COLUMNS, "event_type")
