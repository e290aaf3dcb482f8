"""Results do not depend on the session time zone: timestamps are wall-clock
values without a zone."""

import pytest

from dialtone.plans import queries as Q
from tests.conftest import scale_dir
from tests.oracle import rows_of, sort_key

NAMES = ["short_calls_in_window", "monthly_yoy_change", "city_traffic_share",
         "check_call_in_contract", "allowance_overage_per_year", "stream_feed_quality"]


@pytest.mark.parametrize("name", NAMES)
def test_same_result_in_another_zone(spark, name):
    root = scale_dir("sf0.001")
    base = sorted(rows_of(getattr(Q, name)(spark, root).toPandas()), key=sort_key)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        other = sorted(rows_of(getattr(Q, name)(spark, root).toPandas()), key=sort_key)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert base == other
