"""Station lists stored as JSON arrays, where the array index is the station number."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.errors import SetupError
from fleetlake.functions.jsontext import (
    parse_array_items,
    variant_to_double,
    parse_json_strict,
    variant_to_string,
)
from fleetlake.operators.rows import with_columns_computed_once

# Leaf fields are variants so that a type mismatch does not invalidate the station or document.
STATION_ITEM_SCHEMA = """struct<
    name: variant, lat: variant, lon: variant, previous: variant, max_speed: variant,
    route_id: variant, zone_id: variant
>"""
APPROACH_SCHEMA = "array<struct<lat: variant, lon: variant>>"


def parse_documents(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``items`` of each document that is one complete JSON array."""
    parsed = with_columns_computed_once(documents, items=parse_array_items("doc_text"))
    return parsed.filter(F.col("items").isNotNull()).select("doc_id", "items")


def extract_stations(parsed_documents: DataFrame) -> DataFrame:
    """Explode ``parse_documents`` output into one ``schemas.STATION_SCHEMA`` row per item.

    Document columns are kept. Non-object items still get a number, so later stations do not shift.
    """
    document_columns = [name for name in parsed_documents.columns if name != "items"]
    items = parsed_documents.select(
        *document_columns, F.posexplode("items").alias("position", "item")
    )
    station = F.col("station")
    return with_columns_computed_once(
        items, station=parse_json_strict("item", STATION_ITEM_SCHEMA)
    ).select(
        *document_columns,
        F.col("position").cast("bigint").alias("station_no"),
        variant_to_string(station["name"]).alias("name"),
        *_coordinate_columns(station),
        F.transform(
            station["previous"].try_cast(APPROACH_SCHEMA),
            lambda point: F.struct(*_coordinate_columns(point)),
        ).alias("previous"),
        variant_to_double(station["max_speed"]).alias("max_speed"),
        variant_to_string(station["route_id"]).alias("route_id"),
        variant_to_string(station["zone_id"]).alias("zone_id"),
    )


def read_station_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a station list from a single JSON file, for use as a job's ``stations`` input."""
    documents = spark.read.text(path, wholetext=True).select(
        F.lit(0).alias("doc_id"), F.col("value").alias("doc_text")
    )
    parsed_documents = parse_documents(documents)
    if parsed_documents.count() != 1:
        raise SetupError(
            f"{path} is not one file that holds a complete JSON array of stations"
        )
    return extract_stations(parsed_documents).drop("doc_id")


def _coordinate_columns(point: Column) -> list[Column]:
    return [variant_to_double(point[axis]).alias(axis) for axis in ("lat", "lon")]
