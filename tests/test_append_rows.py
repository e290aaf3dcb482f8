"""Generic inserts: defaults, id assignment and every rule, on small rows
built here, including rows that break each rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dialtone.operators.maintenance import append_rows
from dialtone.sources.tables import load_core
from tests.seed import write_seed


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("seed_append"))
    write_seed(spark, root)
    return load_core(spark, root)


def _reasons(rejected, key):
    return {r[key]: sorted(r.reasons) for r in rejected.collect()}


def test_plans_get_defaults_and_ids(spark, seed):
    batch = spark.createDataFrame([("Max", 500), ("FREE", 100), ("Tiny", -5)],
                                  "plan_name string, minutes int")
    table, rejected = append_rows(seed, "plans", batch, order_by=["plan_name"])
    rows = {r.plan_name: r for r in table.collect()}
    assert rows["Max"].plan_id == 5 and rows["Max"].sms == 0 and rows["Max"].mb == 0
    bad = {r.plan_name: sorted(r.reasons) for r in rejected.collect()}
    assert bad == {"FREE": ["unique"], "Tiny": ["range"]}
    assert table.count() == 4


def test_calls_every_rule(spark, seed):
    T = dt.datetime
    batch = spark.createDataFrame([
        (26, 1, T(2022, 3, 1, 10), "200", 60),      # good
        (27, 1, T(2020, 12, 31, 23, 59, 59), "200", 60),  # before start
        (28, 1, T(2024, 3, 2, 0, 0), "200", 60),  # after end
        (29, 99, T(2022, 3, 1), "200", 60),         # unknown contract
        (30, 1, T(2022, 3, 1), "694000000212345678901", 60),  # 21 characters
        (31, 1, T(2022, 3, 1), "200", 0),           # zero duration
        (1, 1, T(2022, 3, 1), "200", 10),           # id already stored
        (32, 1, None, "200", 10),                   # missing time
    ], "call_id long, contract_id long, phone_datetime timestamp_ntz, called_phone string, duration int")
    table, rejected = append_rows(seed, "calls", batch)
    assert _reasons(rejected, "call_id") == {
        27: ["before_start"], 28: ["after_end"], 29: ["foreign_key"], 30: ["length"],
        31: ["range"], 1: ["primary_key"], 32: ["not_null"]}
    assert table.count() == 13
    assert table.filter(F.col("call_id") == 26).count() == 1


def test_cities_names_clash_ignoring_case_and_accents(spark, seed):
    batch = spark.createDataFrame([("NÓRTHPORT", 10, None), ("Évora", 10, None), ("evora", 5, None)],
                                  "city_name string, population int, avg_income decimal(12,2)")
    table, rejected = append_rows(seed, "cities", batch, order_by=["city_name"])
    bad = {r.city_name: sorted(r.reasons) for r in rejected.collect()}
    assert bad == {"NÓRTHPORT": ["not_null", "unique"], "Évora": ["not_null", "unique"],
                   "evora": ["not_null", "unique"]}


def test_fail_mode_raises(spark, seed):
    batch = spark.createDataFrame([(8, "X", "Y", dt.date(1990, 1, 1), "Other", 1)],
                                  "customer_id long, first_name string, last_name string, "
                                  "date_of_birth date, gender string, city_id long")
    with pytest.raises(ValueError):
        append_rows(seed, "customers", batch, on_violation="fail")
