"""Column names and schemas shared by every layer."""

from pyspark.sql import types as T

# The eleven business columns of a transaction, in record order.
BUSINESS_COLUMNS = [
    "transaction_id",
    "customer_id",
    "category",
    "item",
    "price_per_unit",
    "quantity",
    "total_spent",
    "payment_method",
    "location",
    "transaction_date",
    "discount_applied",
]

# Header names of the franchise CSV files, in the same order as BUSINESS_COLUMNS.
CSV_HEADERS = [
    "Transaction ID",
    "Customer ID",
    "Category",
    "Item",
    "Price Per Unit",
    "Quantity",
    "Total Spent",
    "Payment Method",
    "Location",
    "Transaction Date",
    "Discount Applied",
]

# Text columns that lose surrounding white space in silver.
STRIPPED_TEXT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "category",
    "item",
    "payment_method",
    "location",
]

MEASURE_COLUMNS = ["price_per_unit", "quantity", "total_spent"]

# Raw columns whose missing values are flagged, and the flag each one gets.
MISSING_FLAGS = {
    "item": "item_missing_flag",
    "price_per_unit": "price_missing_flag",
    "quantity": "quantity_missing_flag",
    "total_spent": "total_missing_flag",
    "discount_applied": "discount_missing_flag",
}

RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in BUSINESS_COLUMNS])

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("item", T.StringType(), True),
        T.StructField("price_per_unit", T.DoubleType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("total_spent", T.DoubleType(), True),
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("transaction_date", T.TimestampNTZType(), True),
        T.StructField("discount_applied", T.StringType(), True),
    ]
)

SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# True where no other row has the row's transaction id. Distinct ids are then mostly counted as rows, see marts.distinct_orders.
ID_ONCE = "id_once"

# Order of the daily feature table.
FEATURE_TABLE_COLUMNS = [
    "date",
    "daily_revenue",
    "daily_order_count",
    "daily_quantity_sold",
    "avg_order_value",
    "avg_price_per_unit",
    "unique_customers",
    "unique_items_sold",
    "unique_categories_sold",
    "online_order_ratio",
    "instore_order_ratio",
    "discount_yes_ratio",
    "discount_no_ratio",
    "discount_not_applicable_ratio",
    "year",
    "month",
    "day",
    "day_of_week",
    "weekend_flag",
    "lag_1",
    "lag_7",
    "rolling_avg_7",
]
