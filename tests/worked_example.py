"""A twelve-action log, made up for the tests, that separates the documented
and as-coded semantics and covers day-part edges, the 7-day boundary and ties."""

from __future__ import annotations

import datetime

ROWS = """1,1,M,PageView,10,Phone,2018-04-01 05:59:00
2,1,M,PageView,20,Coat,2018-04-08 06:00:00
3,1,M,Order,10,Phone,2018-04-02 10:59:00
4,1,M,Order,10,Phone,2018-04-08 11:00:00
5,1,M,Order,10,Phone,2018-04-09 13:59:00
6,2,F,SavedCart,20,Coat,2018-04-15 14:00:00
7,2,F,Order,20,Coat,2018-04-15 18:59:00
8,2,F,Order,30,Tea,2018-04-15 19:00:00
9,3,M,SavedCart,10,Phone,2018-04-10 23:59:00
10,3,M,Comment,30,Tea,2018-04-12 00:00:00
11,4,U,Order,30,Tea,2018-04-05 12:00:00
12,5,F,Follow,40,Book,2018-04-03 09:00:00"""

SCHEMA = ("action_id bigint, customer_id bigint, gender string, type string, "
          "product_id bigint, category string, action_time timestamp_ntz")


def rows():
    out = []
    for line in ROWS.splitlines():
        a, c, g, t, p, cat, ts = line.split(",")
        out.append((int(a), int(c), g, t, int(p), cat,
                    datetime.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")))
    return out


def actions(spark):
    from basketlens.functions.time import time_parts

    return time_parts(spark.createDataFrame(rows(), SCHEMA))
