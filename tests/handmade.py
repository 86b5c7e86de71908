"""Small hand-made tables; every row is invented for the tests.

The cohort rows pin down the matching and counting rules: unanchored
status matches, the stricter anchor pattern, the strict history cutoff,
calendar-month offsets, payment fan-out, NULL sums and eligibility.
"""

from datetime import datetime
from decimal import Decimal

from cohortlens.sources import schemas


def ts(s):
    return datetime.fromisoformat(s) if s else None


def dec(s, places=4):
    return Decimal(s).quantize(Decimal(1).scaleb(-places)) if s else None


USERS = [
    ("u1", "2017-04-10 09:00:00", "main", False),
    ("u2", "2017-04-30 23:00:00", "main", False),
    ("u3", "2017-03-15 12:00:00", "MAIN", False),
    ("u4", "2017-12-05 08:00:00", "main", False),
    ("u5", "2017-06-01 10:00:00", "main", False),
    ("u6", "2017-04-12 10:00:00", "other", False),
    ("u7", "2017-04-13 10:00:00", "main", True),
    ("u8", "2017-04-14 10:00:00", "main", None),
    ("u9", "2017-04-20 10:00:00", "main", False),
]

ORDERS = [
    (1, "u1", "2017-04-30 23:59:59", "success", "utilities", "electricity"),
    (2, "u1", "2017-05-01 00:00:00", "SUCCESSFUL", "recharge", "prepaid"),
    (3, "u1", "2017-08-02 10:00:00", "unsuccessful", "travel", "bus"),
    (4, "u2", "2017-04-30 23:30:00", "comped", "travel", "cab"),
    (5, "u2", "2017-05-20 10:00:00", "confirmed", "travel", "bus"),
    (6, "u3", "2017-04-01 00:00:00", "success", "utilities", "gas"),
    (7, "u3", "2017-05-03 10:00:00", "success", "utilities", "water"),
    (8, "u4", "2017-11-20 10:00:00", "success", "utilities", None),
    (9, "u4", "2018-01-10 10:00:00", "success", "recharge", "prepaid"),
    (10, "u5", "2017-06-15 10:00:00", "completed", "travel", "bus"),
    (11, "u6", "2017-04-15 10:00:00", "success", "utilities", "postpaid"),
    (12, "u6", "2017-04-16 10:00:00", "success", "recharge", "postpaid"),
    (13, "u7", "2017-04-15 10:00:00", "success", "travel", "bus"),
    (14, "u8", "2017-04-15 10:00:00", "success", "travel", "bus"),
    (15, "u9", "2017-04-25 10:00:00", "failed", "travel", "bus"),
]

PAYMENTS = [
    (1, "60.00", "5.00"), (1, "40.00", "0.00"), (2, "50.00", None), (3, "30.00", "3.00"),
    (4, "10.00", "10.00"), (5, "200.00", "20.00"), (6, "999.00", "99.00"), (7, "70.00", "7.00"),
    (8, "25.00", "0.00"), (9, "35.00", "1.50"), (11, "500.00", "50.00"), (13, "500.00", "50.00"),
    (14, "500.00", "50.00"), (15, "500.00", "50.00"),
]

SEGMENT = [(0, "u1"), (1, "u1"), (2, "u3"), (3, "u7"), (4, "nobody")]

TXNS = [
    (1, "2017-04-01 10:00:00", "GMV", "10.00"),
    (2, "2017-04-02 10:30:00", "GMV", "20.00"),
    (3, "2017-04-15 10:59:59", "GMV", "30.00"),
    (4, "2017-05-03 10:10:00", "GMV", "15.00"),
    (5, "2017-05-03 10:50:00", "GMV", "25.00"),
    (6, "2017-05-04 10:00:00", "GMV", "100.00"),
    (7, "2017-04-16 10:00:00", "GMV", "7.00"),
    (8, "2017-04-02 10:30:00", "Discount", "2.00"),
    (9, "2017-03-31 10:00:00", "GMV", "900.00"),
    (10, "2017-06-03 10:05:00", "GMV", "25.00"),
    (11, "2017-06-03 10:20:00", "GMV", "15.00"),
    (12, "2017-06-03 10:40:00", "GMV", "1.00"),
    (13, "2017-06-03 10:50:00", "GMV", "5.00"),
    (14, "2017-06-03 11:00:00", "GMV", "500.00"),
]


def users(spark):
    return spark.createDataFrame([(u, ts(d), m, f) for u, d, m, f in USERS], schemas.APP_USERS)


def orders(spark):
    return spark.createDataFrame([(i, u, ts(d), s, dm, sd) for i, u, d, s, dm, sd in ORDERS], schemas.ORDER_LOG)


def payments(spark):
    rows = [(100 + n, o, dec(a), dec(d), None) for n, (o, a, d) in enumerate(PAYMENTS)]
    return spark.createDataFrame(rows, schemas.PAYMENT_ROWS)


def segment(spark):
    return spark.createDataFrame(SEGMENT, schemas.SAVED_SEGMENT)


def txns(spark):
    rows = [(i, ts(t), m, dec(v, 2), "u1", None, ts(t)) for i, t, m, v in TXNS]
    return spark.createDataFrame(rows, schemas.UNIT_TXNS)
