"""Command line: run the stored experiment jobs with ``python -m armature`` or ``spark-submit``.

Example::

    spark-submit --py-files armature.zip armature/cli.py run \\
        --orders /data/shop/shop_orders.parquet --payments /data/shop/order_payments.parquet \\
        --customers /data/shop/shop_customers.parquet --out /data/runs/aug-2017 \\
        --start "2017-08-01 00:00:00" --end "2017-08-31 23:59:59" --seed 7 --report
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from armature.plans import jobs
from armature.settings import ExperimentSettings
from armature.sources.store import TableStore


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="armature", description="A/B experiment analytics jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="ingest, build and analyse; optionally the report tables")
    run.add_argument("--orders", required=True, help="order snapshots")
    run.add_argument("--payments", required=True, help="payments")
    run.add_argument("--customers", required=True, help="customer records")
    run.add_argument("--assignments", default=None, help="log of recorded arms; without it, arms come from a hash")
    run.add_argument("--format", choices=["parquet", "csv", "csv_lines"], default="parquet", help="format of the raw tables")
    run.add_argument("--out", required=True, help="output folder for the stored tables and exports")
    run.add_argument("--start", default="2017-08-01 00:00:00", help="first instant of the test window")
    run.add_argument("--end", default="2017-08-31 00:00:00", help="last instant of the test window")
    run.add_argument("--seed", type=int, default=7)
    run.add_argument("--arms", default="A,B", help="comma-separated arm labels")
    run.add_argument("--weights", default="0.5,0.5", help="comma-separated arm weights")
    run.add_argument("--alpha", type=float, default=0.05)
    run.add_argument("--stop-after", choices=["ingest", "build", "analyse"], default=None)
    run.add_argument("--report", action="store_true", help="also write the headline and display tables")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    arms = tuple(a.strip() for a in args.arms.split(","))
    settings = ExperimentSettings(
        start=args.start,
        end=args.end,
        seed=args.seed,
        arms=arms,
        weights=tuple(float(w) for w in args.weights.split(",")),
        alpha=args.alpha,
        control=arms[0],
        treatment=arms[1] if len(arms) > 1 else arms[0],
    )
    spark = SparkSession.builder.appName("armature").getOrCreate()
    inputs = jobs.InputPaths(args.orders, args.payments, args.customers, args.assignments, args.format)
    result = jobs.run_experiment(spark, inputs, args.out, settings, stop_after=args.stop_after)
    summary = {name: {"path": r.path, "skipped": r.skipped, **r.manifest} for name, r in result.stages.items()}
    if args.report and args.stop_after is None:
        stage, _ = jobs.report_job(spark, TableStore(spark, args.out), settings)
        summary["report"] = {"path": stage.path}
    print(json.dumps(summary, indent=2, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
