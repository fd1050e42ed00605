"""Log schema and the fixed vocabulary of the behaviour log."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Behaviour log columns in delivery order, with their Spark types.
LOG_FIELDS = [
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("action_time", TimestampNTZType()),
    ("action_id", LongType()),
    ("type", StringType()),
    ("age_range", IntegerType()),
    ("gender", StringType()),
    ("customer_register_date", TimestampNTZType()),
    ("customer_level", IntegerType()),
    ("city_level", IntegerType()),
    ("brand", StringType()),
    ("shop_id", LongType()),
    ("category", StringType()),
    ("product_market_date", TimestampNTZType()),
    ("vender_id", LongType()),
    ("fans_number", LongType()),
    ("vip_number", LongType()),
    ("shop_register_date", TimestampNTZType()),
    ("shop_category", StringType()),
    ("shop_score", DoubleType()),
]

# The landing time added when a row reaches the stored log.
RECEIVED_FIELD = ("received_at", TimestampNTZType())

ACTION_SCHEMA = StructType([StructField(n, t, True) for n, t in LOG_FIELDS])
LOG_SCHEMA = StructType(
    [StructField(n, t, True) for n, t in LOG_FIELDS + [RECEIVED_FIELD]]
)
ACTION_COLUMNS = [n for n, _ in LOG_FIELDS]
LOG_COLUMNS = ACTION_COLUMNS + [RECEIVED_FIELD[0]]

# The five behaviour names, spelled exactly as the log spells them.
PAGE_VIEW = "PageView"
SAVED_CART = "SavedCart"
ORDER = "Order"
FOLLOW = "Follow"
COMMENT = "Comment"
BEHAVIOURS = (PAGE_VIEW, SAVED_CART, ORDER, FOLLOW, COMMENT)

# The cart spelling that the original label script looks up by mistake.
SAVED_CART_MISSPELLED = "Savedcart"

# Day parts as (first hour, last hour, label), both hours inclusive:
# small hours, morning, midday, afternoon, evening.
DAY_PARTS = (
    (0, 5, "凌晨"),
    (6, 10, "上午"),
    (11, 13, "中午"),
    (14, 18, "下午"),
    (19, 23, "晚上"),
)

# Label values: yes, no, never purchased.
YES = "是"
NO = "否"
NEVER_PURCHASED = "未购买"

# Behaviour weights for tag scoring as documented: view, favourite, cart,
# order, comment; any other behaviour text gets the fallback.
BEHAVIOUR_WEIGHTS = {
    "PageView": 0.3,
    "Follow": 0.5,
    "SavedCart": 1.0,
    "Order": 1.5,
    "Comment": 2.0,
}
# The weight table as the original tag script codes it: no favourite entry
# and a lower-case comment key.
BEHAVIOUR_WEIGHTS_AS_CODED = {
    "PageView": 0.3,
    "SavedCart": 1.0,
    "Order": 1.5,
    "comment": 2.0,
}
DEFAULT_BEHAVIOUR_WEIGHT = 0.3

# Daily decay rate of tag weights (half-life about 4.45 days).
DECAY_RATE = 0.1556

# Reference date of the original jobs, after the log's last day.
AS_OF = "2018-05-01"
TRAILING_WINDOWS = (7, 15)
TOP_K = 10
