"""Reference SQL queries, stored next to the jobs as ``<name>.sql`` in the DuckDB dialect.

Each query defines a job's output without optimizing for scale, so it serves as both a concise
specification and an independent test oracle. Its ``-- uses:`` line lists the other queries that
it references as tables, and it may call the ``SQL_MACROS`` below.
"""

import re
from functools import cache
from pathlib import Path

SQL_MACROS = {
    "great_circle_m": """CASE WHEN {0} + {1} + {2} + {3} IS NOT NULL THEN
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians({2} - {0}) / 2) ^ 2
            + cos(radians({0})) * cos(radians({2})) * sin(radians({3} - {1}) / 2) ^ 2
        )))
    END""",
    "event_label": """CASE
        WHEN NOT EXISTS (
            SELECT 1 FROM station_points AS p
            WHERE p.station_no = {1}.station_no
                AND p.lat_e6 = round({0}.lat * 1e6) AND p.lon_e6 = round({0}.lon * 1e6)
        ) THEN 'OFF_ROUTE'
        WHEN NOT isnan({0}.speed_kmh) AND {0}.speed_kmh > {1}.max_speed THEN 'OVERSPEED'
        WHEN {0}.acceleration_ms2 < -3 THEN 'HARSH_BRAKE'
        ELSE 'NORMAL'
    END""",
    "risk_of": """CASE
        WHEN isnan({0}) OR {1} IS NULL THEN NULL
        WHEN 5 * {0} <= 4 * {1} THEN 'LOW'
        WHEN {0} <= {1} THEN 'MEDIUM'
        ELSE 'HIGH'
    END""",
    "mean_in_hundredths": """CASE
        WHEN bool_or(isnan({0})) THEN 'NaN'::DOUBLE
        ELSE floor((200 * sum(try_cast({0} AS DECIMAL(18, 9))) + count(*)) / (2 * count(*))) / 100
    END""",
}

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(([^()]*)\)")


def list_statement_names() -> list[str]:
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a query over the ``Dataset`` tables, with dependencies as CTEs and macros expanded."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in _resolve_dependencies(name)
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    return _MACRO_CALL_PATTERN.sub(
        lambda match: SQL_MACROS[match[1]].format(*match[2].split(", ")), query
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [*(cte for dep in direct_deps for cte in _resolve_dependencies(dep)), name]
        )
    )
