"""Retail sales analytics on Spark.

Raw point-of-sale rows and franchise CSV deliveries are landed, repaired into one
typed silver table, summarised into gold marts, profiled, explored, and used to
train and compare daily-revenue forecasters with MLlib.
"""

__version__ = "0.1.0"
