"""orderlake: a Spark-native lake for marketplace order data.

Loads the operational tables (buyers, orders, order lines, payments, reviews,
products, sellers and the category translation) into typed Parquet tables, either
in full or as dated incremental batches that are safe to replay, and computes the
dashboard reports (sales, categories, cities, delivery times, reviews, KPIs) as
parameterised DataFrame functions with CSV and JSON output.
"""

__version__ = "0.1.0"
