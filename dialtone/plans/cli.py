"""Command-line entry for spark-submit.

    spark-submit --py-files dialtone.zip dialtone/plans/cli.py <job> --root R --out O [...]

Every job reads the tables under ``--root`` and writes under ``--out``.
"""

from __future__ import annotations

import argparse
import os
import sys

from dialtone.plans import jobs as J
from dialtone.plans.totals import maintain_usage_totals_job
from dialtone.session import get_session, work_dir


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="dialtone")
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, mode: bool = False) -> argparse.ArgumentParser:
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--root", required=True, help="folder holding <table>.parquet")
        s.add_argument("--out", required=True, help="folder to write results into")
        if mode:
            s.add_argument("--mode", choices=J.MODES, default="quarantine")
        return s

    job("validate", "check every integrity rule over the five core tables")
    job("clean-calls", "write valid calls and the dropped rows")
    job("dedupe-calls", "write calls without repeated rows")
    a = job("append-calls", "load the call feed into calls", mode=True)
    a.add_argument("--load-key", required=True, help="name of this load; a rerun replaces it")
    b = job("append-rows", "load the batches of new rows for all core tables", mode=True)
    b.add_argument("--load-key", required=True, help="name of this load; a rerun replaces it")
    job("call-mart", "write one wide table of all calls")
    job("rate-calls", "split every call's seconds into free ones and those beyond the plan")
    v = job("pseudonymise", "write a copy of the core tables without names and phone numbers")
    v.add_argument("--secret-variable", required=True, help="environment variable that holds the secret")
    t = job("usage-totals", "carry out deletes, call edits and the feed load, and keep the monthly totals")
    t.add_argument("--load-key", required=True, help="name of the feed load; a rerun replaces it")
    job("contract-history", "write every version of every contract")
    job("update-calls", "apply call edits", mode=True)
    job("upsert-contracts", "merge the contract change log")
    job("delete-restrict", "carry out delete requests", mode=True)
    job("delete-cascade", "delete requested contracts with their calls")
    job("rekey", "renumber ids and rewrite references")
    r = job("refresh-reports", "write the report set for a year")
    r.add_argument("--year", type=int, default=2022)
    o = job("report", "run one report over everything stored and loaded")
    o.add_argument("--name", required=True, choices=J.REPORTS, help="the report")
    o.add_argument("--set", nargs="*", default=[], metavar="PARAMETER=VALUE", help="the report's own parameters")
    job("nightly", "apply a day's change inputs and validate")
    s = job("run-streams", "keep the five result tables of the call feed up to date")
    s.add_argument("--source", required=True, help="folder or glob of feed files")
    s.add_argument("--checkpoint", help="streaming checkpoint folder")
    s.add_argument("--interval", default="1 minute")
    m = job("run-months", "issue monthly usage from the call feed, each month once and for good")
    m.add_argument("--source", required=True, help="folder or glob of feed files, landing in order of arrival")
    m.add_argument("--checkpoint", required=True, help="streaming checkpoint folder")
    m.add_argument("--horizon-days", type=int, default=10)
    return p


def _parameter(text: str) -> tuple[str, int | str]:
    """``year=2023`` as a name and a value; whole numbers become ints."""
    name, _, value = text.partition("=")
    return name, int(value) if value.lstrip("-").isdigit() else value


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = get_session(f"dialtone-{args.job}")
    if args.job == "validate":
        J.validate_tables_job(spark, args.root, args.out)
    elif args.job == "clean-calls":
        J.clean_calls_job(spark, args.root, args.out)
    elif args.job == "dedupe-calls":
        J.dedupe_calls_job(spark, args.root, args.out)
    elif args.job == "append-calls":
        J.append_calls_job(spark, args.root, args.out, args.load_key, args.mode)
    elif args.job == "append-rows":
        J.append_rows_job(spark, args.root, args.out, args.load_key, args.mode)
    elif args.job == "call-mart":
        J.call_mart_job(spark, args.root, args.out)
    elif args.job == "rate-calls":
        J.rate_calls_job(spark, args.root, args.out)
    elif args.job == "pseudonymise":
        J.pseudonymise_job(spark, args.root, args.out, os.environ[args.secret_variable])
    elif args.job == "usage-totals":
        maintain_usage_totals_job(spark, args.root, args.out, args.load_key)
    elif args.job == "contract-history":
        J.contract_history_job(spark, args.root, args.out)
    elif args.job == "update-calls":
        J.update_calls_job(spark, args.root, args.out, args.mode)
    elif args.job == "upsert-contracts":
        J.upsert_contracts_job(spark, args.root, args.out)
    elif args.job == "delete-restrict":
        J.delete_restrict_job(spark, args.root, args.out, args.mode)
    elif args.job == "delete-cascade":
        J.delete_cascade_job(spark, args.root, args.out)
    elif args.job == "rekey":
        J.rekey_cascade_job(spark, args.root, args.out)
    elif args.job == "refresh-reports":
        J.refresh_reports_job(spark, args.root, args.out, args.year)
    elif args.job == "report":
        J.report_job(spark, args.root, args.out, args.name, **dict(map(_parameter, args.set)))
    elif args.job == "nightly":
        J.nightly_maintenance_job(spark, args.root, args.out)
    elif args.job == "run-months":
        from dialtone.sources.tables import read_table
        from dialtone.streaming.months import run_months

        run_months(spark, args.source, read_table(spark, args.root, "contracts"), args.out, args.checkpoint,
                   args.horizon_days, once=False).awaitTermination()
    elif args.job == "run-streams":
        from pyspark.sql import functions as F

        from dialtone.sources.tables import read_table
        from dialtone.streaming import feed as ST

        calls = read_table(spark, args.root, "calls")
        contracts = read_table(spark, args.root, "contracts")
        plans = read_table(spark, args.root, "plans")
        base = calls.agg(F.coalesce(F.max("call_id"), F.lit(0))).first()[0]
        ckpt = args.checkpoint or work_dir(spark, "streams-checkpoint")
        query = ST.run_streams(spark, args.source, contracts, plans, base, args.out, ckpt,
                               once=False, interval=args.interval)
        query.awaitTermination()


if __name__ == "__main__":
    main(sys.argv[1:])
