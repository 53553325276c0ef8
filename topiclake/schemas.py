"""Record schemas: the broker envelope and the payload shapes."""

from pyspark.sql import types as T

# Columns of a broker record, as Spark's Kafka source returns them.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])

# An order as it sits on a bill: the processed shape.
BILL_ORDER = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("person_id", T.IntegerType()),
])

BILL = T.StructType([
    T.StructField("person_id", T.IntegerType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("orders", T.ArrayType(BILL_ORDER)),
])

# Topic names and the table folder that holds each log.
TOPIC_TABLES = {
    "text": "text_records",
    "simple": "simple_records",
    "object": "message_records",
    "person": "person_records",
    "command": "order_records",
}
