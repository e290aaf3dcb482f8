"""Loading all batches of new rows, against loading them one line at a time."""

import datetime as dt
import unicodedata

import pyarrow.parquet as pq
import pytest

from dialtone.operators import reports as R
from dialtone.plans import jobs as J
from dialtone.sources.schemas import BATCHES, KEYS, LINKS, NULLABLE, SCHEMAS, TEXT_LIMITS, UNIQUE_COLUMNS
from dialtone.sources.tables import read_table
from tests.conftest import scale_dir


def _fold(text):
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))


def _bad(table, line, tables, taken):
    """Whether a line breaks a rule, given the rows accepted so far."""
    columns = [f.name for f in SCHEMAS[table].fields[1:]]
    if any(line[c] is None for c in columns if (table, c) not in NULLABLE):
        return True
    if any(t == table and line[c] is not None and len(line[c]) > n for (t, c), n in TEXT_LIMITS.items()):
        return True
    if any(c == table and line[column] not in tables[parent] for c, column, parent in LINKS):
        return True
    if table == "cities":
        return line["population"] <= 0 or line["avg_income"] < 0 or _fold(line["city_name"]) in taken
    if table == "plans":
        return min(line["minutes"], line["sms"], line["mb"]) < 0 or _fold(line["plan_name"]) in taken
    if table == "customers":
        return line["gender"].lower() not in ("male", "female")
    if table == "contracts":
        return line["end_date"] < line["start_date"] or line["phone_number"] in taken
    contract = tables["contracts"][line["contract_id"]]
    return line["duration"] <= 0 or not contract["start_date"] <= line["phone_datetime"].date() <= contract["end_date"]


def _one_by_one(root):
    tables, out = {}, set()
    for table, batch in BATCHES.items():
        stored = pq.read_table(f"{root}/{table}.parquet").to_pylist()
        rows = tables[table] = {row[KEYS[table]]: row for row in stored}
        unique = next(((c, folded) for t, c, folded in UNIQUE_COLUMNS if t == table), None)

        def name(row, unique=unique):
            value = row[unique[0]] if unique else None
            return _fold(value) if value is not None and unique[1] else value

        taken, last = {name(row) for row in stored} - {None}, max(rows)
        lines = {line["batch_line"]: line for line in pq.read_table(f"{root}/{batch}.parquet").to_pylist()}
        for number in sorted(lines):
            if not _bad(table, lines[number], tables, taken):
                last += 1
                rows[last] = lines[number]
                taken.add(name(lines[number]))
                out.add((table, number, last))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_batches_load_as_if_line_by_line(spark, tmp_path, scale):
    root, out = scale_dir(scale), str(tmp_path)
    want = _one_by_one(root)
    for _ in range(2):  # a rerun appends nothing twice
        got = J.append_rows_job(spark, root, out, load_key="first").collect()
        assert len(got) == len(want) and {tuple(row) for row in got} == want
    cities = J.current_tables(spark, root, out)["cities"].count() - read_table(spark, root, "cities").count()
    assert cities == sum(table == "cities" for table, _, _ in want)


def test_second_load_goes_on_from_the_first(spark, tmp_path):
    """The same batches again, as another load: unique names are taken now, all else is new."""
    root, out = scale_dir("sf0.001"), str(tmp_path)
    first = {tuple(r) for r in J.append_rows_job(spark, root, out, load_key="first").collect()}
    second = {tuple(r) for r in J.append_rows_job(spark, root, out, load_key="second").collect()}
    assert {t for t, _, _ in second} == {"customers", "calls"}
    for table, key in (("customers", "customer_id"), ("calls", "call_id"), ("cities", "city_id")):
        ids = [{new for t, _, new in load if t == table} for load in (first, second)]
        stored = {r[0] for r in read_table(spark, root, table).select(key).collect()}
        now = {r[0] for r in J.current_tables(spark, root, out)[table].select(key).collect()}
        assert not ids[0] & ids[1] and now == stored | ids[0] | ids[1]
    # A report run by name over everything equals the report over these tables.
    tables = J.current_tables(spark, root, out)
    want = sorted(map(tuple, R.duration_by_plan(tables["calls"], tables["contracts"], 2023).collect()))
    assert sorted(map(tuple, J.report_job(spark, root, out, "duration_by_plan", year=2023).collect())) == want
    plain = R.duration_by_plan(*[read_table(spark, root, t) for t in ("calls", "contracts")], 2023).collect()
    assert sum(seconds for _, seconds in want) > sum(r.total_duration for r in plain)


def test_bad_lines_stop_the_load_in_fail_mode(spark, tmp_path):
    with pytest.raises(J.RejectedInput):
        J.append_rows_job(spark, scale_dir("sf0.001"), str(tmp_path), load_key="first", mode="fail")
    assert not list(tmp_path.iterdir())


def test_reports_see_loaded_calls(spark, tmp_path):
    root, out = scale_dir("sf0.001"), str(tmp_path)
    loaded = J.append_calls_job(spark, root, out, load_key="first")
    calls = J.current_tables(spark, root, out)["calls"]
    assert calls.count() == read_table(spark, root, "calls").count() + loaded.count()
    # The feed's calls are later than all stored ones.
    late = calls.where(calls.phone_datetime >= dt.datetime(2023, 7, 1))
    totals = R.duration_by_plan(late, read_table(spark, root, "contracts"), 2023)
    assert totals.count() > 0
