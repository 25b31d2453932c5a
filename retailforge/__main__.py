"""Run one job from the command line and write its result as Parquet.

    python -m retailforge JOB DATA_DIR OUTPUT [--master local[8]] [--checkpoint-dir DIR]

JOB is a job name such as ``revenue_by_store_status`` (``--list`` prints them).
"""

from __future__ import annotations

import argparse
import inspect

from .plans import approx, batches, change_feed, customers, generate, load, lookalike, quality, rebuild, reports, streams, tables
from .session import build_session

_MODULES = (reports, quality, change_feed, batches, generate, tables, load, approx, streams, customers, lookalike, rebuild)


def jobs() -> dict[str, object]:
    """Every public job of the plans modules: functions taking (spark, data_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m retailforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job output, if the session has none")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    spark = build_session(args.master, **{"spark.ui.enabled": "false"})
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    available[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
