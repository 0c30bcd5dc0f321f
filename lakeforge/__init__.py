"""lakeforge: a Spark-native bronze → silver → gold lakehouse for sales, stock and machine data.

Every job is a lazy DataFrame plan: raw tables are read with declared schemas, cleaned into
silver, joined and rolled up into gold, and reported on with Spark SQL or DataFrame operations.
"""

__all__ = ["schemas"]
