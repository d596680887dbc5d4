"""Run one job from the command line and write its result as Parquet.

    python -m lodestar reviews.review_tfidf_long /data/tables --out /shared/out/tfidf
    python -m lodestar listings.listing_price_moments /data/tables --show

The job is ``<module>.<function>`` from ``lodestar.plans``,
``lodestar.streaming.jobs`` (``streaming.<function>``) or
``lodestar.streaming.alarms``.  The session comes
from the settings of ``spark-submit``, which stay as they are; ``--master`` and
``--checkpoint-dir`` fill in what is missing.
"""

from __future__ import annotations

import argparse
import importlib

from lodestar.session import build_session

_PLANS = ("listings", "reviews", "phrases", "search", "models", "housing", "house_values")
_MODULES = {name: f"lodestar.plans.{name}" for name in _PLANS} | {
    "streaming": "lodestar.streaming.jobs", "alarms": "lodestar.streaming.alarms"}


def resolve(name: str):
    module, _, function = name.partition(".")
    if module not in _MODULES or not function:
        raise SystemExit(f"unknown job {name!r}; use one of {sorted(_MODULES)} followed by .<function>")
    job = getattr(importlib.import_module(_MODULES[module]), function, None)
    if job is None or function.startswith("_"):
        raise SystemExit(f"{_MODULES[module]} has no job {function!r}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lodestar", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. reviews.review_tfidf_long")
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (the path must not exist)")
    parser.add_argument("--show", action="store_true", help="print the first rows")
    parser.add_argument("--master", help="Spark master, if spark-submit or its settings don't name one")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and written outputs")
    args = parser.parse_args(argv)
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, extra=extra)
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    if args.show or not args.out:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
