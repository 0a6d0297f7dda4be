"""Command-line runner: ``python -m quarry JOB DATA_DIR [--output PATH]``.

JOB is the name of a job function in one of the ``quarry.plans`` modules
(for example ``top_items`` or ``degrees_of_separation``); ``--list`` prints
them. The result is shown, or written as Parquet or CSV with ``--output``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import quarry.plans


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every ``(spark, data_dir, ...)`` job of the plans modules, by function name."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for info in pkgutil.iter_modules(quarry.plans.__path__):
        module = importlib.import_module(f"quarry.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def job_params(job: Callable[..., DataFrame], pairs: list[str]) -> dict[str, object]:
    """Keyword arguments from ``NAME=VALUE`` texts, typed like the parameters' defaults."""
    signature = inspect.signature(job)
    params: dict[str, object] = {}
    for pair in pairs:
        name, sep, text = pair.partition("=")
        if not sep or name not in signature.parameters or name in ("spark", "data_dir"):
            raise ValueError(f"{job.__name__} has no parameter {name!r}")
        default = signature.parameters[name].default
        if isinstance(default, bool):
            params[name] = text.lower() in ("1", "true", "yes")
        elif isinstance(default, (int, float)):
            params[name] = type(default)(text)
        else:
            params[name] = text
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, converted to the type of its default (repeatable)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    job = available[args.job]
    try:
        params = job_params(job, args.param)
    except ValueError as err:
        parser.error(str(err))
    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    result = job(spark, args.data_dir, **params)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
