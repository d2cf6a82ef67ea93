"""A small hand-worked retail data set, built in the test process.

All rows are made up for the tests. Feed 1 and feed 2 carry the same
products under different key names; the order file has a conflicting
header (O2), an exact repeated line (O3) and a product with no price (P5).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

FEED_1 = [
    ("f1.json", 0, "P1", "Kettle", "Kitchen", "Aster", "19.99", "4.5", "120", None),
    ("f1.json", 1, "P2", "Laptop", "Computing", "Birch", "1200.50", "n/a", "12.7", "gray"),
    ("f1.json", 2, "P3", None, "Kitchen", "Aster", "1", None, None, None),
    ("f1.json", 3, "P4", "Cable", None, None, "5", None, None, None),
    ("f1.json", 4, None, "No key", None, None, "9", None, None, None),
]
FEED_1_SCHEMA = ("file_name string, pos bigint, product_id string, name string, category string, "
                 "brand string, price string, rating string, reviews_count string, color string")

FEED_2 = [
    ("f2.json", 0, "P1", "Kettle copy", "Kitchen", "Aster", "25", None, None, None),
    ("f2.json", 1, "P3", "Mug", "Kitchen", "Birch", "7.25", "4", "8", None),
    ("f2.json", 2, "P5", "Mouse", "Computing", "Aster", "call us", None, None, "0.2"),
    ("f2.json", 3, "P6", "Rake", "Garden", "Cedar", "12", None, None, None),
]
FEED_2_SCHEMA = ("file_name string, pos bigint, item_id string, product_title string, department string, "
                 "manufacturer string, cost string, avg_review_score string, num_reviews string, weight_kg string")

LANDED = dt.datetime(2024, 3, 3, 8, 0, 0)
ORDER_LINES = [
    ("orders.csv", 2, LANDED, "O1", "C1", "2024-02-27", "P1", "2"),
    ("orders.csv", 3, LANDED, "O1", "C1", "2024-02-27", "P2", "1"),
    ("orders.csv", 4, LANDED, "O2", "C2", "2024-02-28", "P3", "4"),
    ("orders.csv", 5, LANDED, "O2", "C9", "2024-03-05", "P4", "3"),
    ("orders.csv", 6, LANDED, "O3", "C1", "2024-03-02", "P1", "1"),
    ("orders.csv", 7, LANDED, "O3", "C1", "2024-03-02", "P1", "1"),
    ("orders.csv", 8, LANDED, "O3", "C1", "2024-03-02", "P5", "6"),
]
LINE_SCHEMA = ("file_name string, line_no bigint, landed_at timestamp, order_id string, customer_id string, "
               "order_date string, product_id string, quantity string")


def feeds(spark: SparkSession):
    return spark.createDataFrame(FEED_1, FEED_1_SCHEMA), spark.createDataFrame(FEED_2, FEED_2_SCHEMA)


def lines(spark: SparkSession, rows=None):
    return spark.createDataFrame(ORDER_LINES if rows is None else rows, LINE_SCHEMA)
