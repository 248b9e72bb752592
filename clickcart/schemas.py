"""Declared schemas of the shop's raw tables and of the derived tables.

Every reader applies one of these schemas instead of inferring one, so a file
with a drifted column type fails at read time rather than deep inside a job.
"""

from pyspark.sql import types as T

VISITOR_EVENTS = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("visitorid", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("itemid", T.LongType()),
    T.StructField("transactionid", T.LongType()),
])

ITEM_PROPERTIES = T.StructType([
    T.StructField("timestamp", T.LongType()),
    T.StructField("itemid", T.LongType()),
    T.StructField("property", T.StringType()),
    T.StructField("value", T.StringType()),
])

USER_FACTORS = T.StructType([
    T.StructField("visitorid", T.LongType()),
    T.StructField("factors", T.ArrayType(T.FloatType())),
])

ITEM_FACTORS = T.StructType([
    T.StructField("itemid", T.LongType()),
    T.StructField("factors", T.ArrayType(T.FloatType())),
])

RECOMMEND_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("visitorid", T.LongType()),
    T.StructField("n", T.IntegerType()),
])

# The sixteen ranker features, in the order the model consumes them.
FEATURES = [
    "category_id",
    "hour",
    "dayofweek",
    "is_weekend",
    "is_evening",
    "is_working_hours",
    "item_popularity",
    "item_conversion_rate",
    "recent_item_popularity",
    "item_popularity_ratio",
    "category_popularity",
    "category_conversion_rate",
    "user_event_count",
    "user_purchase_rate",
    "user_item_interaction_count",
    "user_category_affinity",
]

# Item side features of the collective factorization, in model order.
SIDE_FEATURES = [
    "category_id",
    "item_popularity",
    "item_conversion_rate",
    "recent_item_popularity",
    "category_popularity",
    "category_conversion_rate",
]
