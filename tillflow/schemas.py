"""Schemas and fixed values of the retail transaction feed.

The feed has four shapes: the source rows a producer draws from, the
comma-joined message it publishes (inside the message-log envelope), the
record parsed from that message, and the keyed result table the consumer
stores.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic the producer publishes to and the consumer subscribes to.
TOPIC = "transaction_data"

# Namespace and table of the keyed result table.
RESULT_NAMESPACE = "transaction_data"
RESULT_TABLE = "transaction_data_table"

# Text stored for a missing transaction time (day 00, so never a real date).
SENTINEL_TIME = "Sun Jan 00 00:00:00 IST 0000"

# Text stored for a missing description or country.
UNKNOWN_TEXT = "unknown"

# Text the producer sends for a missing value.
MISSING_TOKEN = "nan"

# Header line of the landing CSV files, fields in payload order.
CSV_HEADER = (
    "UserId,TransactionId,TransactionTime,ItemCode,ItemDescription,"
    "NumberOfItemsPurchased,CostPerItem,Country"
)

# Cell texts that mean "missing" in the landing CSV files.
CSV_NA_TOKENS = (
    "", "NA", "N/A", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "n/a", "<NA>", "#N/A", "#NA",
)

# Source columns in payload order (the eight fields after row_no).
SOURCE_FIELDS = (
    "userid",
    "transactionid",
    "transactiontime",
    "itemcode",
    "itemdescription",
    "numberofitemspurchased",
    "costperitem",
    "country",
)

INTEGER_FIELDS = ("userid", "transactionid", "itemcode", "numberofitemspurchased")
TEXT_FIELDS = ("transactiontime", "itemdescription", "country")
CATEGORICAL_FIELDS = ("itemdescription", "country")

# Source row name -> result table name.
RESULT_NAMES = {
    "userid": "user_id",
    "transactionid": "transaction_id",
    "transactiontime": "transaction_time",
    "itemcode": "item_code",
    "itemdescription": "item_description",
    "numberofitemspurchased": "number_of_items_purchased",
    "costperitem": "cost_per_item",
    "country": "country",
}

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("userid", T.LongType()),
        T.StructField("transactionid", T.LongType()),
        T.StructField("transactiontime", T.StringType()),
        T.StructField("itemcode", T.LongType()),
        T.StructField("itemdescription", T.StringType()),
        T.StructField("numberofitemspurchased", T.LongType()),
        T.StructField("costperitem", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

POSITION_COLUMNS = ("topic", "partition", "offset")

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("userid", T.IntegerType()),
        T.StructField("transactionid", T.IntegerType()),
        T.StructField("transactiontime", T.StringType()),
        T.StructField("itemcode", T.IntegerType()),
        T.StructField("itemdescription", T.StringType()),
        T.StructField("numberofitemspurchased", T.IntegerType()),
        T.StructField("costperitem", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("transaction_id", T.IntegerType()),
        T.StructField("transaction_time", T.StringType()),
        T.StructField("item_code", T.IntegerType()),
        T.StructField("item_description", T.StringType()),
        T.StructField("number_of_items_purchased", T.IntegerType()),
        T.StructField("cost_per_item", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("total_cost", T.DoubleType()),
    ]
)

RESULT_COLUMNS = tuple(f.name for f in RESULT_SCHEMA.fields)
RESULT_KEY = "id"

# Typed table loaded from the landing CSV files.
CSV_TYPED_SCHEMA = T.StructType(
    [
        T.StructField("userid", T.LongType()),
        T.StructField("transactionid", T.LongType()),
        T.StructField("transactiontime", T.StringType()),
        T.StructField("itemcode", T.LongType()),
        T.StructField("itemdescription", T.StringType()),
        T.StructField("numberofitemspurchased", T.LongType()),
        T.StructField("costperitem", T.DoubleType()),
        T.StructField("country", T.StringType()),
    ]
)
