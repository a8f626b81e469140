"""Load and compare station list drafts, and assess their impact on historical events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import rules
from fleetlake.functions.numeric import floor_div
from fleetlake.operators.ordered import Ordering, with_previous
from fleetlake.operators.rows import deduplicate_events
from fleetlake.operators.stations import (
    join_stations,
    label_events,
    on_route_position_keys,
)
from fleetlake.schemas import MEASUREMENT_COLUMNS
from fleetlake.scratch import materialize
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.sources.route_documents import extract_stations, parse_documents

UNKNOWN_STATION = "UNKNOWN_STATION"

# Maps each change flag to the station fields it compares.
_CHANGE_FLAG_COLUMNS = {
    "name_changed": ["name"],
    "moved": ["lat", "lon"],
    "limit_changed": ["max_speed"],
    "approach_changed": ["previous"],
}


def list_stations(documents: DataFrame) -> DataFrame:
    """Return one row per station entry in each parseable document."""
    return extract_stations(parse_documents(documents)).select(
        "doc_id",
        "station_no",
        "name",
        "lat",
        "lon",
        "max_speed",
        F.array_size("previous").alias("previous_count"),
    )


def compare_drafts(documents: DataFrame) -> DataFrame:
    """Diff each parseable document against the previous parseable one by station number."""
    parsed_docs = materialize(parse_documents(documents))
    ordering = Ordering([], ["doc_id"], floor_div("doc_id", 1_000_000))
    doc_pairs = (
        with_previous(parsed_docs.select("doc_id"), ordering)
        .select("doc_id", F.col("previous.doc_id").alias("base_doc_id"))
        .dropna()
    )
    fields = [name for names in _CHANGE_FLAG_COLUMNS.values() for name in names]
    stations = extract_stations(parsed_docs).select(
        "doc_id", "station_no", F.struct(*fields).alias("new")
    )
    base = stations.withColumnsRenamed({"doc_id": "base_doc_id", "new": "old"})
    join_keys = ["doc_id", "station_no", "base_doc_id"]
    joined = stations.join(doc_pairs, "doc_id").join(
        base.join(doc_pairs, "base_doc_id"), join_keys, "full"
    )

    old, new = F.col("old"), F.col("new")
    flags = [
        F.when(
            old.isNotNull() & new.isNotNull(),
            F.struct(*(old[name] for name in names))
            != F.struct(*(new[name] for name in names)),
        ).alias(flag)
        for flag, names in _CHANGE_FLAG_COLUMNS.items()
    ]
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *join_keys, change_type.alias("change_type"), *flags
    )


def relabel_under_drafts(
    events: DataFrame, stations: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count events by current label and by the label each draft would assign.

    All events are first counted as ``UNKNOWN_STATION`` for every draft. They are then joined only
    to drafts that list their station and counted before any shuffle. Those counts are subtracted
    from ``UNKNOWN_STATION`` and added to the new labels.
    """
    parsed_docs = materialize(parse_documents(documents))
    unknown_label = F.lit(UNKNOWN_STATION)
    deduplicated = deduplicate_events(events, "next_station", *MEASUREMENT_COLUMNS)
    labelled = materialize(
        label_events(deduplicated, stations, keep_unknown=True).select(
            "next_station",
            *MEASUREMENT_COLUMNS,
            F.coalesce("event_type", unknown_label).alias("current_label"),
        )
    )

    labels = F.lit([*rules.INCIDENT_COUNTS.values(), rules.NORMAL, UNKNOWN_STATION])
    initial_counts = (
        parsed_docs.select("doc_id", F.explode(labels).alias("current_label"))
        .join(labelled.groupBy("current_label").count(), "current_label")
        .withColumn("draft_label", unknown_label)
    )
    draft_stations = extract_stations(parsed_docs)
    delta_rows = F.stack(F.lit(2), "new_label", "count", unknown_label, -F.col("count"))
    count_deltas = (
        join_stations(
            labelled,
            draft_stations,
            "doc_id",
            "max_speed",
            on_route_position_keys().alias("route_keys"),
        )
        .withColumn("new_label", rules.event_type("route_keys", "max_speed"))
        .groupBy("doc_id", "current_label", "new_label")
        .count()
        .select("doc_id", "current_label", delta_rows.alias("draft_label", "count"))
    )
    return (
        initial_counts.unionByName(count_deltas)
        .groupBy("doc_id", "current_label", "draft_label")
        .agg(F.sum("count").alias("event_count"))
        .filter(F.col("event_count") > 0)
    )


def route_document_load(spark: SparkSession, location: Location) -> DataFrame:
    """Load the stations of every parseable route document, numbered by position."""
    return list_stations(Dataset(spark, location).route_documents)


def route_document_changes(spark: SparkSession, location: Location) -> DataFrame:
    """Report the changes between consecutive station list drafts."""
    return compare_drafts(Dataset(spark, location).route_documents)


def route_draft_impact(spark: SparkSession, location: Location) -> DataFrame:
    """Report how adopting each station list draft would relabel historical events."""
    data = Dataset(spark, location)
    return relabel_under_drafts(data.events, data.stations, data.route_documents)
