"""Run one job over a warehouse folder and store its result.

    python -m tickbars JOB ROOT OUT [name=value ...]

Parameters are passed to the job as keyword arguments, typed like the job's
defaults (``none`` means None). The result is written to OUT as Parquet; OUT must not
exist yet. The Spark web UI stays off unless ``--ui`` is given.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tickbars.plans import backfill, gold, streams

MODULES = (backfill, gold, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    found[name] = fn
    return found


def _value(text: str, default):
    """A parameter value typed like the job's default for it; ``none`` means None."""
    if text.lower() == "none":
        return None
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, (int, float)):
        return type(default)(text)
    return text


def main(argv: list[str] | None = None) -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="tickbars", description="Run a tick analytics job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("root", help="folder holding <table>.parquet for each stored table")
    parser.add_argument("out", help="where to write the result as Parquet")
    parser.add_argument("params", nargs="*", help="name=value keyword arguments of the job")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    args = parser.parse_args(argv)
    defaults = {k: v.default for k, v in inspect.signature(known[args.job]).parameters.items()}
    kwargs = {}
    for pair in args.params:
        name, text = pair.split("=", 1)
        if name not in defaults:
            parser.error(f"{args.job} has no parameter {name}")
        kwargs[name] = _value(text, defaults[name])
    builder = SparkSession.builder.appName(f"tickbars-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    known[args.job](spark, args.root, **kwargs).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
