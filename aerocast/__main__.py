"""Command line: run one job over a folder of landed tables.

    python -m aerocast plans.forecast.forecast_with_baseline /data/tables
    python -m aerocast plans.jobs.refresh_daily /data/tables --param as_of=2025-01-01
    python -m aerocast plans.daily.daily_aqi_history /data/tables --output /data/out/aqi

A job is named by its module below ``aerocast`` and its function.  With
``--output`` the result is written as Parquet; otherwise its first rows
are shown.  ``--master`` picks the Spark master when no cluster session
is provided by ``spark-submit``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from aerocast.session import build_session


def _job(name: str):
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit("name a job as <module>.<function>, e.g. plans.forecast.forecast_with_baseline")
    return getattr(importlib.import_module(f"aerocast.{module}"), function)


def _typed(job, name: str, value: str):
    """The text as a number if the parameter's default is one."""
    if name not in inspect.signature(job).parameters:
        raise SystemExit(f"the job has no parameter {name}")
    default = inspect.signature(job).parameters[name].default
    return type(default)(value) if type(default) in (int, float) else value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m aerocast", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function below aerocast, e.g. plans.jobs.refresh_daily")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per landed table")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, e.g. as_of=2025-01-01 (repeatable)")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--master", help="Spark master; default: that of spark-submit")
    args = parser.parse_args(argv)

    job = _job(args.job)
    params = {name: _typed(job, name, value) for name, value in (p.split("=", 1) for p in args.param)}
    result = job(build_session(args.master), args.data_dir, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
