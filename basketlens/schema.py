"""Column names and schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Headers of a delivery of invoice lines, as the shop's export writes them.
RAW_COLUMNS = [
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "CustomerID",
    "Country",
]

# Our name for each delivery header.
RAW_TO_TYPED = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "Price": "price",
    "CustomerID": "customer_id",
    "Country": "country",
}

TRANSACTION_COLUMNS = list(RAW_TO_TYPED.values())

# The text export: every value arrives as text.
RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType(), True),
        T.StructField("stock_code", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("quantity", T.DoubleType(), True),
        T.StructField("invoice_ts", T.TimestampNTZType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("country", T.StringType(), True),
    ]
)

CALENDAR_COLUMNS = ["year", "month", "day_of_week", "hour"]

CUSTOMER_COLUMNS = [
    "customer_id",
    "num_transactions",
    "total_spend",
    "avg_order_value",
    "std_order_value",
    "total_items",
    "first_purchase",
    "last_purchase",
    "customer_lifetime_days",
    "days_since_last_purchase",
    "purchase_rate",
]

RFM_COLUMNS = ["recency", "frequency", "monetary"]

# The three inputs of both models.
MODEL_FEATURES = ["num_transactions", "total_spend", "customer_lifetime_days"]

# Segment names, in the order the naming rules hand them out.
SEGMENT_NAMES = ["Champions", "Low Value", "At Risk", "New Customers", "Core Customers"]
