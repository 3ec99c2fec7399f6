"""Command line: run the daily layered pipeline or any job.

    spark-submit --py-files tarmac.zip -m tarmac daily-run --sources /data/src \\
        --warehouse /lake/groundops --run-date 2026-06-01
    python -m tarmac adopt --warehouse /lake/groundops --sources /data/src
    python -m tarmac job route_conflicts --sources /data/src --output /reports/route_conflicts

``--sources`` is a folder of ``<table>.parquet`` source tables.  ``adopt``
stores an existing bronze flight table and power-feed buckets in the
warehouse once, before the first daily run.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys


def _jobs() -> dict:
    from tarmac.jobs import bronze, equipment, gold, metrics, pipeline, quality, silver, streaming

    out = {}
    for mod in (bronze, equipment, silver, gold, quality, metrics, pipeline, streaming):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params == ["spark", "folder"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tarmac")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("daily-run", help="bronze, silver, gold and exports for one day")
    run.add_argument("--sources", required=True)
    run.add_argument("--warehouse", required=True)
    run.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today())
    run.add_argument("--month", default=None, help="usage bucket silver reads (default: this run's bucket)")
    run.add_argument("--stop-after", choices=["bronze", "silver", "gold"], default=None)
    run.add_argument("--by-name", action="store_true", help="let <layer>.<table> lead to the newest complete tables")
    run.add_argument("--incremental", action="store_true", help="add new flights to silver instead of rebuilding it")
    run.add_argument("--audit", action="store_true", help="print the table audit afterwards")
    adopt = sub.add_parser("adopt", help="store existing bronze tables in the warehouse")
    adopt.add_argument("--sources", required=True)
    adopt.add_argument("--warehouse", required=True)
    job = sub.add_parser("job", help="run one job and write or show its result")
    job.add_argument("name", choices=sorted(_jobs()))
    job.add_argument("--sources", required=True)
    job.add_argument("--output", default=None, help="Parquet folder for the result (default: show it)")
    args = parser.parse_args(argv)

    from tarmac.jobs.common import Warehouse, load
    from tarmac.jobs.pipeline import layout_of
    from tarmac.plans import bronze, pipeline
    from tarmac.session import build_session
    from tarmac.sources import storage
    from tarmac.sources.feeds import FLIGHTS, FLIGHTS_BRONZE, GPU, GPU_MONTHLY, PCA, ROUTES

    spark = build_session()
    if args.command == "adopt":
        wh = Warehouse(args.warehouse)
        bronze.adopt_flight_table(spark, load(spark, args.sources, FLIGHTS_BRONZE), wh.bronze.flights)
        storage.copy_table(spark, load(spark, args.sources, GPU_MONTHLY), wh.bronze.gpu_monthly,
                           ["load_month", bronze.LOAD_DATE])
        return 0
    if args.command == "daily-run":
        wh = Warehouse(args.warehouse)
        layout = layout_of(wh)
        report = pipeline.daily_run(spark, load(spark, args.sources, FLIGHTS), load(spark, args.sources, GPU),
                                    load(spark, args.sources, PCA), load(spark, args.sources, ROUTES), layout,
                                    args.run_date, args.month, stop_after=args.stop_after,
                                    by_name=args.by_name, incremental=args.incremental)
        for (layer, name), n in sorted(report.counts.items()):
            print(f"{layer}.{name}: {n} rows")
        for fmt, path in report.exports.items():
            print(f"export {fmt}: {path}")
        if args.audit:
            pipeline.audit(spark, layout, report).show(truncate=False)
        return 0
    df = _jobs()[args.name](spark, args.sources)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
