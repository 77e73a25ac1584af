"""salesmart: a Spark-native sales warehouse.

Raw CRM and ERP feeds are landed as bronze Parquet, cleaned into a star
schema (customer, product and date dimensions around a sales fact) behind
quality gates, published to a serving store and summarised by gold reports.
Every step is a DataFrame plan that Spark partitions and shuffles itself.
"""

from salesmart.config import WarehouseConfig

__all__ = ["WarehouseConfig"]
