"""Incident aggregations by episode, station and map grid cell."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import rules
from fleetlake.functions.clock import seconds_between
from fleetlake.functions.geo import grid_cell
from fleetlake.functions.numeric import floor_div, finite_or_null
from fleetlake.operators.ordered import collapse_runs
from fleetlake.operators.rows import deduplicate_events, top_n_per_key
from fleetlake.operators.stations import label_events
from fleetlake.operators.steps import order_events_by_bus
from fleetlake.sources.dataset import Dataset, Location

EPISODE_GAP_SECONDS = 30
HOTSPOTS_PER_ZONE = 5
HEAVY_CELL_SHARE = 0.005

# Map cell sizes in millionths of a degree; each is a multiple of the first.
HEATMAP_CELL_SIZES = (1_000, 10_000, 100_000)


def find_episodes(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Collapse each bus's consecutive events with the same incident label into episodes."""

    def is_same_episode(earlier: Column, later: Column) -> Column:
        gap = seconds_between(earlier["event_ts"], later["event_ts"])
        return (earlier["event_type"] == later["event_type"]) & (
            gap <= EPISODE_GAP_SECONDS
        )

    def is_incident(event: Column) -> Column:
        return event["event_type"] != rules.NORMAL

    speed = finite_or_null("speed_kmh").alias("top_speed")
    labelled, ordering, _ = order_events_by_bus(
        label_events(events, stations), "event_type", speed
    )
    episodes = collapse_runs(
        labelled, ordering, is_same_episode, is_incident, measures={"top_speed": F.max}
    )
    return episodes.select(
        F.col("first.event_id").alias("first_event_id"),
        "bus_id",
        "first.event_type",
        F.col("first.event_ts").alias("start_ts"),
        F.col("last.event_ts").alias("end_ts"),
        F.col("row_count").alias("event_count"),
        "top_speed",
    )


def rank_hotspots(
    events: DataFrame, stations: DataFrame, top_n: int = HOTSPOTS_PER_ZONE
) -> DataFrame:
    """Return the ``top_n`` stations by incident count for each zone and incident type."""
    counts = (
        deduplicate_events(label_events(events, stations), "station_no", "event_type")
        .groupBy("station_no")
        .agg(*rules.label_counts())
        .withColumnsRenamed(rules.INCIDENT_COUNTS)
        .unpivot(["station_no", "total_events"], None, "event_type", "incident_count")
        .filter(F.col("incident_count") > 0)
        .join(stations.select("station_no", "name", "zone_id"), "station_no")
    )
    rank_order = [F.desc("incident_count"), "station_no"]
    ranked = top_n_per_key(
        counts, ["zone_id", "event_type"], rank_order, top_n, "hotspot_rank"
    )
    return ranked.select(
        "zone_id",
        "event_type",
        "hotspot_rank",
        "station_no",
        "name",
        "incident_count",
        (F.col("incident_count") / F.col("total_events")).alias("incident_share"),
    )


def count_by_map_cell(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Count events and incidents per cell at three grid resolutions, rolled up from the finest."""
    base_cell_size = HEATMAP_CELL_SIZES[0]
    binned_events = label_events(events, stations).withColumns(
        grid_cell(base_cell_size)
    )
    scale = floor_div("cell_size", base_cell_size)
    return (
        deduplicate_events(binned_events, "cell_y", "cell_x", "event_type")
        .groupBy("cell_y", "cell_x")
        .agg(*rules.label_counts())
        .withColumn("cell_size", F.explode(F.lit(list(HEATMAP_CELL_SIZES))))
        .groupBy(
            "cell_size",
            *(floor_div(axis, scale).alias(axis) for axis in ("cell_y", "cell_x")),
        )
        .agg(*rules.summed_label_counts())
    )


def find_heavy_cells(
    events: DataFrame, stations: DataFrame, min_share: float = HEAVY_CELL_SHARE
) -> DataFrame:
    """Return the cells of the finest grid that hold at least ``min_share`` of all off-route rows.

    The counts happen to be exact: map-side aggregation reduces rows to cells, whose number is
    bounded by the size of the city, so this costs no more than merging sketches centrally.
    """
    cell_counts = (
        label_events(events, stations)
        .filter(rules.has_event_type(rules.OFF_ROUTE))
        .withColumns(grid_cell(HEATMAP_CELL_SIZES[0]))
        .groupBy("cell_y", "cell_x")
        .agg(F.count("*").alias("approx_count"))
    )
    return cell_counts.withColumn(
        "off_route_total", cell_counts.agg(F.sum("approx_count")).scalar()
    ).filter(F.col("approx_count") / F.col("off_route_total") >= min_share)


def incident_episodes(spark: SparkSession, location: Location) -> DataFrame:
    """Collapse incidents into episodes, so that continuous speeding counts once."""
    dataset = Dataset(spark, location)
    return find_episodes(dataset.events, dataset.stations)


def station_hotspots(spark: SparkSession, location: Location) -> DataFrame:
    """Return the top five stations by incident count for each zone and incident type."""
    dataset = Dataset(spark, location)
    return rank_hotspots(dataset.events, dataset.stations)


def incident_heatmap(spark: SparkSession, location: Location) -> DataFrame:
    """Return event and incident counts per map cell at three zoom levels."""
    dataset = Dataset(spark, location)
    return count_by_map_cell(dataset.events, dataset.stations)


def approx_off_route_cells(spark: SparkSession, location: Location) -> DataFrame:
    """Return the heavy-hitter map cells that account for a large share of off-route events."""
    dataset = Dataset(spark, location)
    return find_heavy_cells(dataset.events, dataset.stations)
