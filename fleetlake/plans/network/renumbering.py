"""Migrate historical events to a station list whose numbers have been shifted by insertions."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import names
from fleetlake.functions.geo import great_circle_m
from fleetlake.operators.graphs import connected_components
from fleetlake.operators.proximity import get_cell_id, get_nearby_cell_ids
from fleetlake.scratch import materialize
from fleetlake.sinks.tables import Table, Warehouse
from fleetlake.sources import Source
from fleetlake.sources.dataset import Dataset, Location
from fleetlake.sources.route_documents import extract_stations, parse_documents

SAME_STATION_M = 100

_PAIR_SCHEMA = "station_no bigint, new_station_no bigint, distance_m double"
_MATCH_ORDER = ["is_renamed", "millimetres", "station_no", "new_station_no"]


def pair_stations(old_stations: DataFrame, new_stations: DataFrame) -> DataFrame:
    """Map each old ``station_no`` to ``new_station_no`` and ``distance_m``, null if unmatched.

    Candidate pairs within 100 metres are matched greedily: same name first, then by distance.
    Pairs only conflict within a connected component, so each component is matched independently.
    """
    cell_size_m = 2 * SAME_STATION_M
    new_by_cell = new_stations.select(
        F.struct("*").alias("new"), get_cell_id("lat", "lon", cell_size_m).alias("cell")
    )
    distance = great_circle_m("lat", "lon", "new.lat", "new.lon")
    pairs = materialize(
        old_stations.withColumn(
            "cell",
            F.explode(get_nearby_cell_ids("lat", "lon", SAME_STATION_M, cell_size_m)),
        )
        .join(new_by_cell, "cell")
        .where(distance <= SAME_STATION_M)
        .select(
            "station_no",
            F.col("new.station_no").alias("new_station_no"),
            distance.alias("distance_m"),
            F.round(distance * 1000).alias("millimetres"),
            F.coalesce(F.col("name") != F.col("new.name"), F.lit(True)).alias(
                "is_renamed"
            ),
            F.xxhash64(F.lit("old"), "station_no").alias("source"),
            F.xxhash64(F.lit("new"), "new.station_no").alias("target"),
        )
    )
    components = connected_components(pairs.select("source", "target"))
    matches = (
        pairs.join(components, F.col("source") == F.col("node"))
        .groupBy("component")
        .applyInPandas(_match_greedily, _PAIR_SCHEMA)
    )
    return old_stations.select("station_no").join(matches, "station_no", "left")


def renumber_history(
    silver: Source,
    stations: DataFrame,
    documents: Source,
    numbers: Table,
    target: Table,
) -> None:
    """Overwrite ``target`` with historical events renumbered to match the latest parseable draft.

    The old number is kept in ``original_station``; ``next_station`` is null if it has no match.
    ``numbers`` is overwritten with the old-to-new mapping and each station's event count.
    """
    drafts = materialize(parse_documents(documents.read()))
    latest_stations = extract_stations(drafts.orderBy(F.desc("doc_id")).limit(1))
    mapping = materialize(pair_stations(stations, latest_stations))
    events = silver.read()
    renumbered = events.join(
        mapping, F.col("next_station") == F.col("station_no"), "left"
    )
    station_columns = {
        "next_station": F.col("new_station_no"),
        "original_station": F.col("next_station"),
    }
    target.replace(
        renumbered.withColumns(station_columns).select(
            *events.columns, "original_station"
        )
    )
    event_counts = events.groupBy(F.col("next_station").alias("station_no")).count()
    numbers.replace(
        mapping.join(event_counts, "station_no", "left").select(
            *mapping.columns, F.zeroifnull("count").alias("event_count")
        )
    )


def station_renumbering(spark: SparkSession, location: Location) -> DataFrame:
    """Report each station's number in the latest draft and the count of affected events."""
    data = Dataset(spark, location)
    warehouse = Warehouse.temporary(spark)
    mapping_table, target = map(
        warehouse.table, (names.STATION_NUMBERS, names.SILVER_RENUMBERED)
    )
    renumber_history(data.silver, data.stations, data.drafts, mapping_table, target)
    return mapping_table.read()


def _match_greedily(pairs: pd.DataFrame) -> pd.DataFrame:
    selected_indices, matched_nodes = [], set()
    for pair in pairs.sort_values(_MATCH_ORDER).itertuples():
        if matched_nodes.isdisjoint((pair.source, pair.target)):
            matched_nodes.update((pair.source, pair.target))
            selected_indices.append(pair.Index)
    return pairs.loc[selected_indices, ["station_no", "new_station_no", "distance_m"]]
