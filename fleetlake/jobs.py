"""Registry of the jobs that maintain the warehouse, with their default input and output tables."""

import inspect
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from fleetlake import names, schemas
from fleetlake.plans.lake import audit, bronze, gold, recovery, refresh, replay, silver
from fleetlake.plans.network import renumbering, station_list
from fleetlake.plans.quality import clocks
from fleetlake.plans.service import activity_sketches
from fleetlake.plans.serving import retention, status
from fleetlake.streaming import (
    arrival_board,
    brake_pattern,
    classify,
    event_time,
    fleet_board,
    monitor,
    off_route_alerts,
    overspeed_alerts,
    route_activity,
    sessions,
    silver_feed,
    store_feed,
)


@dataclass(frozen=True)
class Input:
    """A job's input table. A Parquet path with this schema can be used instead."""

    default: str | None
    schema: str


@dataclass(frozen=True)
class Job:
    """A job definition: its function, defaults for its table parameters, and extra options.

    ``options`` maps each additional parameter to its ``argparse`` keyword arguments.
    """

    function: Callable
    writes: Mapping[str, str] = field(default_factory=dict)
    reads: Mapping[str, Input] = field(default_factory=dict)
    options: Mapping[str, Mapping[str, object]] = field(default_factory=dict)

    def takes(self, parameter: str) -> bool:
        return parameter in inspect.signature(self.function).parameters


_BRONZE_INPUT = {"bronze": Input(names.BRONZE, schemas.TOPIC_RECORD_SCHEMA)}
_SILVER_INPUT = {"silver": Input(names.SILVER, schemas.SILVER_EVENT_SCHEMA)}
_SNAPSHOT_INPUT = {"snapshot": Input(None, schemas.STATUS_SCHEMA)}
_SILVER_WITH_ORIGIN_INPUT = {
    "silver": Input(names.SILVER, schemas.SILVER_WITH_ORIGIN_SCHEMA)
}
_DAILY_GOLD_TABLES = {"gold": names.DAILY_GOLD, "arrivals": names.GOLD_ARRIVALS}
_UPSERTS_OPTION = {
    "action": "store_true",
    "help": "confirm that a write replaces the row of its key",
}
_ROUTE_DOCUMENTS_INPUT = {
    "documents": Input(names.ROUTE_DOCUMENTS, schemas.ROUTE_DOCUMENT_SCHEMA)
}
_CUTOFF_OPTION = {
    "type": datetime.fromisoformat,
    "required": True,
    "help": "ISO-8601 date and time",
}
_SERVING_TABLES = {"status": names.STATUS, "metrics": names.WINDOW_METRICS}

JOBS = {
    "stations": Job(station_list.store_stations, {"target": names.STATIONS}),
    # Lake tables.
    "refresh": Job(refresh.refresh_lake),
    "bronze": Job(bronze.start_bronze, {"target": names.BRONZE}),
    "silver": Job(silver.rebuild_silver, {"silver": names.SILVER}, _BRONZE_INPUT),
    "gold": Job(gold.rebuild_gold, {"gold": names.GOLD}, _SILVER_INPUT),
    "quarantine": Job(
        silver.quarantine_rejects, {"quarantine": names.QUARANTINE}, _BRONZE_INPUT
    ),
    "silver-merge": Job(silver.start_silver_merge, {"silver": names.SILVER}),
    "silver-compact": Job(
        silver.compact_silver, {"target": names.SILVER_BY_DAY}, _SILVER_INPUT
    ),
    "silver-feed": Job(silver_feed.start_silver_feed, {"target": names.SILVER_FEED}),
    "silver-publish": Job(
        audit.publish_audited,
        {
            "target": names.SILVER_PUBLISHED,
            "held": names.SILVER_HELD,
            "report": names.SILVER_AUDIT,
        },
        _BRONZE_INPUT,
    ),
    "recover": Job(
        recovery.recover_quarantined,
        {"silver": names.SILVER, "quarantine": names.QUARANTINE},
        _BRONZE_INPUT,
    ),
    "repair-clocks": Job(
        clocks.store_repaired, {"target": names.SILVER_REPAIRED}, _SILVER_INPUT
    ),
    "renumber": Job(
        renumbering.renumber_history,
        {"numbers": names.STATION_NUMBERS, "target": names.SILVER_RENUMBERED},
        _SILVER_INPUT | _ROUTE_DOCUMENTS_INPUT,
    ),
    "daily-gold": Job(
        gold.build_daily_gold, _DAILY_GOLD_TABLES, _SILVER_WITH_ORIGIN_INPUT
    ),
    "daily-gold-refresh": Job(
        gold.start_daily_gold_refresh, _DAILY_GOLD_TABLES, _SILVER_WITH_ORIGIN_INPUT
    ),
    "sketches": Job(
        activity_sketches.store_sketches,
        {"target": names.ACTIVITY_SKETCHES},
        _SILVER_INPUT,
    ),
    "export": Job(replay.export_messages, reads=_SILVER_INPUT),
    "publish": Job(replay.publish_messages, reads=_SILVER_INPUT),
    # Serving tables.
    "monitor": Job(monitor.start_monitor, _SERVING_TABLES),
    "store-feed": Job(
        store_feed.start_store_feed,
        _SERVING_TABLES,
        options={"upserts_on_write": _UPSERTS_OPTION},
    ),
    "status": Job(monitor.start_status, {"target": names.STATUS}),
    "window-metrics": Job(
        monitor.start_window_metrics, {"target": names.WINDOW_METRICS}
    ),
    "status-seed": Job(status.seed_status, {"target": names.STATUS}, _SNAPSHOT_INPUT),
    "status-backfill": Job(
        status.backfill_status, {"target": names.STATUS}, _SILVER_INPUT
    ),
    "status-retention": Job(
        retention.archive_expired,
        {"status": names.STATUS, "archive": names.STATUS_ARCHIVE},
        options={"cutoff": _CUTOFF_OPTION},
    ),
    "classify": Job(classify.start_classification, {"target": names.CLASSIFIED_EVENTS}),
    "dead-letters": Job(classify.start_dead_letters, {"target": names.DEAD_LETTERS}),
    "event-time-metrics": Job(
        event_time.start_event_time_metrics,
        {"metrics": names.EVENT_TIME_METRICS, "set_aside": names.UNTIMELY_EVENTS},
    ),
    "fleet-board": Job(fleet_board.start_fleet_board, {"target": names.FLEET_BOARD}),
    "arrival-board": Job(
        arrival_board.start_arrival_board,
        {"target": names.ARRIVAL_BOARD, "visits": names.STATION_VISITS},
        _SILVER_INPUT,
    ),
    "sessions": Job(sessions.start_bus_sessions, {"target": names.BUS_SESSIONS}),
    "route-activity": Job(
        route_activity.start_route_activity,
        {"target": names.ROUTE_ACTIVITY, "presence": names.ROUTE_PRESENCE},
    ),
    # Alerts.
    "overspeed-alerts": Job(
        overspeed_alerts.start_overspeed_alerts,
        {"target": names.OVERSPEED_ALERTS, "tallies": names.DRIVER_WINDOWS},
    ),
    "off-route-alerts": Job(
        off_route_alerts.start_off_route_alerts,
        {
            "target": names.OFF_ROUTE_ALERTS,
            "journal": names.ROUTE_VERDICTS,
            "sequences": names.OFF_ROUTE_SEQUENCES,
        },
    ),
    "brake-pattern": Job(
        brake_pattern.start_brake_pattern,
        {"target": names.BRAKES_AFTER_OVERSPEED, "journal": names.DRIVING_INCIDENTS},
    ),
}
