"""Small hand-built raw transaction rows for cleaning tests (made up for the tests)."""

from retailflow.schema import BUSINESS_COLUMNS

# Each tuple: the eleven raw text fields, in record order.
EDGE_CASES = [
    ("T01", "C1", "Food", "Bread", "2.5", "4", "10", "Cash", "Online", "2024-01-05", "True"),
    ("T02", "C1", " Food ", None, None, "2", "5", "Cash", "In-store", "6/1/2024", "False"),
    ("T03", "C2", "Food", "Milk", "4", None, "12", "Card", "Online", "2024-01-07", None),
    ("T04", "C2", "Food", "Milk", "4", "2", "ERROR", "Card", "Online", "2024-01-07", "maybe"),
    ("T05", "C3", "Food", "Milk", "4", None, "10", "Card", "Online", "2024-01-07", "True"),
    ("T06", "C3", "Food", None, "4", None, None, "Card", "Online", "2024-01-07", "True"),
    ("T07", "C3", "Food", "Milk", None, "0", "4", "Card", "Online", "2024-01-07", "True"),
    ("T08", "C3", "Toys", "Kite", "9", "1", "9", "Card", "Online", "31/02/2024", "True"),
    ("T09", "C4", "Toys", "N/A", "9", "1", "9", "Cash", "In-store", "2024-01-08", "False"),
    ("T10", "C4", "Toys", "", "7", "1", "7", "Cash", "", "2024-01-08", "False"),
    ("T11", "C4", "Food", "Roll", "2.5", "2", "6", "Cash", "Online", "01/25/2024", "False"),
    ("T12", "C5", "Food", "Mint", "0.1", None, "0.3", "Cash", "Online", "2024-03-01", "False"),
    ("T13", "C5", "Food", "Gum", None, "8", "1", "Cash", "Online", "2024-03-01", "False"),
    ("T14", "C5", "Food", "Milk", "4", "2.5", "10", "Cash", "Online", "2024-03-01", "False"),
    ("T01", "C1", "Food", "Bread", "2.5", "4", "10", "Cash", "Online", "2024-01-05", "True"),
]


def raw_frame(spark, rows=EDGE_CASES):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in BUSINESS_COLUMNS))
