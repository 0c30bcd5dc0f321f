"""SQL views over layer folders.

Views are defined by SQL text that reads the files by path, so after a layer is rewritten the
same views show the new content without being registered again (a view built from a cached
DataFrame would keep pointing at deleted files).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.sources.versions import current_version_sql, version_path


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def list_layer_tables(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(table, path) for every entry directly in ``folder`` whose name ends in '.parquet'.

    Listing goes through the Hadoop file system of the path, so it works for any store the
    cluster can read. Entries may be files or table folders; the listing is not recursive.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.endswith(".parquet") and len(name) > len(".parquet"):
            found.append((name[: -len(".parquet")], status.getPath().toString()))
    return sorted(found)


def table_queries(spark: SparkSession, folder: str) -> dict[str, str]:
    """For each table directly in ``folder``, SQL that reads it as it is when the query runs."""
    return {
        table: current_version_sql(folder, table) if version_path(spark, folder, table) else f"SELECT * FROM parquet.{quote_ident(path)}"
        for table, path in list_layer_tables(spark, folder)
    }


def register_parquet_views(spark: SparkSession, folder: str) -> list[str]:
    """Create or replace one temporary view per Parquet table directly in ``folder``."""
    queries = table_queries(spark, folder)
    for table, query in queries.items():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {quote_ident(table)} AS {query}")
    return list(queries)


def view_row_counts(spark: SparkSession, views: list[str]) -> DataFrame:
    """(view, rows) with a full scan of each view, as one Spark job."""
    parts = [
        spark.table(quote_ident(v)).groupBy().agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(v).alias("view"), F.col("rows"))
        for v in views
    ]
    if not parts:
        return spark.createDataFrame([], "view string, rows bigint")
    return reduce(DataFrame.unionByName, parts)


# The two named report views over the gold views fact_orders and dim_customers.
REPORT_VIEWS = {
    "v_daily_revenue": """
SELECT date, CAST(SUM(CAST(extended_amount AS DECIMAL(28,6))) AS DOUBLE) AS revenue
FROM fact_orders
GROUP BY date
""",
    "v_customer_lifetime_value": """
SELECT c.customer_id, c.customer_name,
       CAST(SUM(CAST(f.extended_amount AS DECIMAL(28,6))) AS DOUBLE) AS lifetime_value
FROM fact_orders f
JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name
""",
}


def define_report_views(spark: SparkSession) -> list[str]:
    """Create or replace v_daily_revenue and v_customer_lifetime_value over the gold views."""
    for name, query in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {query}")
    return list(REPORT_VIEWS)
