"""Small frames built inside tests. All shops, lines and values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

UPLOAD_SCHEMA = (
    "shop_id bigint, line_code string, date string, promo string, planned_ad_spend_pln string, orders string, "
    "visits string, revenue_pln string, source_file string, received_at timestamp_ntz"
)


def uploads(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (shop_id, line_code, date, promo, budget, orders[, visits, revenue, source_file, received_at])."""
    full = []
    for r in rows:
        r = tuple(r)
        if len(r) == 6:
            r = r + ("100", "1000.00", "inbound/test.csv", dt.datetime(2024, 1, 10, 8, 0))
        full.append(r)
    return spark.createDataFrame(full, UPLOAD_SCHEMA)


def calendar(spark: SparkSession, start: dt.date, days: int, skip: tuple[dt.date, ...] = (),
             repeat: tuple[dt.date, ...] = ()) -> DataFrame:
    rows = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        if d in skip:
            continue
        rows.append((d.isoformat(), str(d.weekday()), "1" if d.weekday() >= 5 else "0"))
    rows += [(d.isoformat(), str(d.weekday()), "1" if d.weekday() >= 5 else "0") for d in repeat]
    return spark.createDataFrame(rows, "date string, day_of_week string, is_weekend string")


def three_days(shop: int = 1, line: str = "T-1", middle_orders: str = "90", middle_budget: str = "500.00",
               middle_date: str = "2024-01-02", middle_promo: str = "0") -> list[tuple]:
    """Three consecutive valid days with the middle one open to corruption."""
    return [
        (shop, line, "2024-01-01", "0", "400.00", "80"),
        (shop, line, middle_date, middle_promo, middle_budget, middle_orders),
        (shop, line, "2024-01-03", "1", "600.00", "100"),
    ]
