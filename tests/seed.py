"""A small set of core tables, invented for the tests.

Each row stands at a boundary of some report: populations at and just above a threshold,
calls at both ends of a time band, contracts ending on the first and last day of a window,
a city without customers, a customer without contracts and months that only one of two
years has.  The answers in test_seed_answers.py are worked out by hand."""

from __future__ import annotations

import datetime as dt

from dialtone.sources.schemas import CORE_TABLES, SCHEMAS

D = dt.date
T = dt.datetime

# city_id, city_name, population, avg_income
CITIES = [
    (1, "Northport", 20001, "900.00"),
    (2, "Southvale", 20000, "0.00"),
    (3, "Eastmere", 60000, "1.50"),
    (4, "Westhollow", 99999, "1200.00"),
]

# plan_id, plan_name, minutes, sms, mb
PLANS = [
    (1, "Freedom Max", 10, 0, 0),
    (2, "freedom mini", 1, 5, 5),
    (3, "Free", 0, 1, 1),
]

# customer_id, first_name, last_name, date_of_birth, gender, city_id
CUSTOMERS = [
    (1, "Ada", "Stone", D(1990, 1, 1), "Female", 1),
    (2, "Ben", "Reed", D(1984, 2, 29), "Male", 1),
    (3, "Cleo", "Marsh", D(2001, 12, 31), "Female", 2),
    (4, "Dan", "Frost", D(1975, 6, 6), "Male", 3),
]

# contract_id, phone_number, start_date, end_date, contract_description, customer_id, plan_id
CONTRACTS = [
    (1, "100", D(2021, 1, 1), D(2024, 3, 1), None, 1, 1),
    (2, "200", D(2021, 1, 1), D(2024, 4, 29), None, 2, 2),
    (3, "300", D(2021, 6, 1), D(2024, 4, 30), "second line", 1, 3),
    (4, "400", D(2021, 1, 1), D(2024, 2, 29), None, 3, 2),
]

# call_id, contract_id, phone_datetime, called_phone, duration
CALLS = [
    (1, 1, T(2022, 6, 1, 8, 0, 0), "200", 29),
    (2, 1, T(2022, 6, 30, 10, 0, 0), "200", 1),
    (3, 1, T(2022, 6, 15, 10, 0, 1), "200", 5),
    (4, 2, T(2022, 6, 15, 9, 0), "300", 30),
    (5, 2, T(2022, 7, 1, 9, 0), "300", 10),
    (6, 2, T(2021, 6, 10, 12, 0), "999", 40),
    (7, 3, T(2022, 1, 31, 23, 59, 59), "999", 7),
    (8, 4, T(2022, 12, 31, 23, 59, 59), "200", 61),
    (9, 2, T(2022, 6, 20, 20, 0), "999", 31),
    (10, 4, T(2021, 12, 31, 10, 0), "100", 122),
    (11, 4, T(2023, 1, 1, 0, 0), "100", 500),
    (12, 1, T(2021, 3, 5, 12, 0), "100", 3),
]

ROWS = {"cities": CITIES, "plans": PLANS, "customers": CUSTOMERS,
        "contracts": CONTRACTS, "calls": CALLS}


def write_seed(spark, root: str, rows: dict | None = None) -> None:
    """Write the five core tables (optionally other rows) under their schemas."""
    from decimal import Decimal

    data = dict(ROWS, **(rows or {}))
    for name in CORE_TABLES:
        table = data[name]
        if name == "cities":
            table = [(a, b, c, Decimal(d) if d is not None else None) for a, b, c, d in table]
        spark.createDataFrame(table, SCHEMAS[name]).coalesce(1).write.mode("overwrite") \
            .parquet(f"{root}/{name}.parquet")
