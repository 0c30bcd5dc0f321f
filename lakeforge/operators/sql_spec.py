"""SQL (DuckDB dialect) that states what some queries return, used to test them.

Each ``sql/<query>.sql`` file holds the body of one query over the raw tables registered as
views under their own names; ``silver_and_fact.sql`` holds the shared silver and fact
definitions that every body may use.
"""

from __future__ import annotations

from pathlib import Path

from lakeforge.functions.text import NULL_TOKENS

_DIR = Path(__file__).with_name("sql")
_PRELUDE = "silver_and_fact"

# White space stripped from both ends, in RE2 syntax (same set as functions.text).
_STRIP = (
    r"^[\t\n\x0b\f\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
    r"|[\t\n\x0b\f\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$"
)


def _tokens() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


# Queries whose result is, by design, that of another query's SQL: each stream or incremental
# job ends with exactly the rows of the batch query it keeps current.
SAME_RESULT_AS = {
    "stream_sensor_ingest": "clean_sensor_readings",
    "stream_sensor_hourly_kpis": "kpi_machine_hourly",
    "stream_downtime_daily": "agg_downtime_daily",
    "stream_order_lines_enriched": "fact_orders",
    "stream_daily_revenue": "daily_revenue",
    "stream_machine_sessions": "machine_sessions",
}


def spec_names() -> list[str]:
    own = [p.stem for p in _DIR.glob("*.sql") if p.stem != _PRELUDE]
    return sorted(own + list(SAME_RESULT_AS))


def spec_sql(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    prelude = (_DIR / f"{_PRELUDE}.sql").read_text()
    prelude = "\n".join(line for line in prelude.splitlines() if not line.startswith("--"))
    body = (_DIR / f"{SAME_RESULT_AS.get(name, name)}.sql").read_text()
    text = "WITH " + prelude.strip() + "\n" + body
    return text.replace("__TOKENS__", _tokens()).replace("__STRIP__", _STRIP)
