"""Bronze → silver cleaners.

Each cleaner maps one raw table to its silver table without a shuffle: null tokens and NaN
become null, a few columns are normalised, and rows failing a rule are filtered out. Nothing is
de-duplicated; repeated raw rows stay repeated. The drop rules are also exposed as reason
expressions so a quarantine job can keep what the cleaners drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.text import normalise_missing, strip_ws, title_case


def clean_customers(customers: DataFrame) -> DataFrame:
    """Lower-case and strip ``email``; title-case and strip ``country``; keep every row."""
    df = normalise_missing(customers)
    return df.withColumns(
        {
            "email": strip_ws(F.lower(F.col("email"))),
            "country": strip_ws(title_case(F.col("country"))),
        }
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Numeric ``unit_price`` (ANSI cast: a non-number fails), category as given; drops nothing."""
    df = normalise_missing(products)
    return df.withColumn("unit_price", F.col("unit_price").cast("double"))


# Ordered drop rules per raw table: (reason, column, test). A row is dropped when the test
# holds, and is quarantined under the first rule it fails. Null never passes "> 0".
DROP_RULES: dict[str, list[tuple[str, str, str]]] = {
    "customers": [],
    "products": [],
    "order_headers": [("customer_id null", "customer_id", "null")],
    "order_lines": [
        ("order_id null", "order_id", "null"),
        ("product_id null", "product_id", "null"),
        ("quantity null", "quantity", "null"),
        ("quantity not positive", "quantity", "not positive"),
    ],
    "inventory_movements": [
        ("quantity null", "quantity", "null"),
        ("quantity not positive", "quantity", "not positive"),
    ],
    "machine_sensor_readings": [
        ("temp_c null", "temp_c", "null"),
        ("vibration_g null", "vibration_g", "null"),
        ("units_per_hour null", "units_per_hour", "null"),
    ],
    "downtime_events": [
        ("duration_mins null", "duration_mins", "null"),
        ("duration_mins not positive", "duration_mins", "not positive"),
    ],
}


def _failed(column: str, test: str) -> Column:
    c = F.col(column)
    return c.isNull() if test == "null" else c <= 0


def drop_reason(table: str) -> Column:
    """The first failing drop rule of a normalised raw row, or null when the row is kept."""
    expr = F.lit(None).cast("string")
    for reason, column, test in reversed(DROP_RULES[table]):
        expr = F.when(_failed(column, test), F.lit(reason)).otherwise(expr)
    return expr


def _keep(table: str) -> Column:
    kept = F.lit(True)
    for _, column, test in DROP_RULES[table]:
        kept = kept & ~F.coalesce(_failed(column, test), F.lit(False))
    return kept


def clean_orders(order_headers: DataFrame) -> DataFrame:
    """Drop headers without a customer; keep all other rows and values as given."""
    return normalise_missing(order_headers).where(_keep("order_headers"))


def clean_order_lines(order_lines: DataFrame) -> DataFrame:
    """Drop lines missing order, product or quantity, and lines with quantity <= 0."""
    return normalise_missing(order_lines).where(_keep("order_lines"))


def clean_inventory(movements: DataFrame) -> DataFrame:
    """Keep movements with a positive quantity; movement type kept exactly as given."""
    return normalise_missing(movements).where(_keep("inventory_movements"))


def clean_sensor_readings(readings: DataFrame) -> DataFrame:
    """Drop readings missing temperature, vibration or throughput (NaN counts as missing)."""
    return normalise_missing(readings).where(_keep("machine_sensor_readings"))


def clean_downtime(events: DataFrame) -> DataFrame:
    """Keep stoppages with a positive duration; everything else stays as given."""
    return normalise_missing(events).where(_keep("downtime_events"))


def clean_calendar(calendar: DataFrame) -> DataFrame:
    """Calendar rows as delivered, with the date as a zone-less timestamp; drops nothing."""
    return normalise_missing(calendar).withColumn("date", F.col("date").cast("timestamp_ntz"))


CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "order_headers": clean_orders,
    "order_lines": clean_order_lines,
    "inventory_movements": clean_inventory,
    "machine_sensor_readings": clean_sensor_readings,
    "downtime_events": clean_downtime,
}
