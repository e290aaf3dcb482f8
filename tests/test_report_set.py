"""The yearly report set, which shares sums of calls, against each report run on its own."""

from dialtone.plans import jobs as J
from dialtone.sources.tables import load_core
from tests.conftest import scale_dir


def test_report_set_equals_single_reports(spark, tmp_path):
    root, out = scale_dir("odd"), str(tmp_path / "reports")
    counts = {r.report: r.rows for r in J.refresh_reports_job(spark, root, out, 2022).collect()}
    assert list(counts) == J.YEARLY_SET
    tables = load_core(spark, root)
    for name in J.FROM_MONTHLY_SUMS:
        written = J.read_table_any(spark, out, name)
        alone = J.run_report(tables, name)
        assert written.dtypes == alone.dtypes, name
        assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, alone.collect()), key=str), name
        assert counts[name] == written.count()
