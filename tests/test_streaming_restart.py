"""The feed stream keeps the same tables however its files land and wherever it stops."""

import os
import time

import pyarrow.parquet as pq
import pytest

from dialtone.operators import sql
from dialtone.sources.tables import read_table
from dialtone.streaming import feed as ST
from tests.conftest import scale_dir
from tests.oracle import assert_same_rows, duckdb_result


def _slice_feed(root: str, folder, parts: int) -> list[str]:
    """Split the feed into files in order of arrival, as a landing folder would hold."""
    table = pq.read_table(f"{root}/call_batch.parquet")
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        paths.append(str(folder / f"part-{i:03d}.parquet"))
        pq.write_table(table.slice(lo, hi - lo), paths[-1])
    return paths


@pytest.mark.parametrize("case", ["in order", "oldest last", "crash before commit"])
def test_same_tables(spark, tmp_path, monkeypatch, case):
    root = scale_dir("sf0.01")
    staged, landing = tmp_path / "all", tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    files = _slice_feed(root, staged, 4)
    if case == "oldest last":
        files = [*files[1:], files[0]]
    contracts, plans, calls = (read_table(spark, root, t) for t in ("contracts", "plans", "calls"))
    base = calls.agg({"call_id": "max"}).first()[0]
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def run():
        ST.run_streams(spark, str(landing), contracts, plans, base, out, checkpoint,
                       files_per_trigger=1).awaitTermination()

    for i, path in enumerate(files):
        os.link(path, landing / os.path.basename(path))
        if case == "crash before commit" and i == 2:
            with monkeypatch.context() as broken:
                # All tables but the last are written when the micro-batch fails.
                broken.setattr(ST, "crossings", lambda usage, lines: 1 / 0)
                with pytest.raises(Exception, match="division by zero"):
                    run()
        if i in (0, 2, 3):
            run()

    for name, result in ST.RESULTS.items():
        assert_same_rows(result(spark, out), duckdb_result(root, sql.statement(name)))
    ids = sorted(r.call_id for r in ST.ingested_calls(spark, out).collect())
    assert ids == list(range(base + 1, base + 1 + len(ids)))
