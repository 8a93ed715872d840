"""Run one named job and show its rows: python -m quire <job> <data_dir> [--rows N]."""

from __future__ import annotations

import argparse
import inspect

from quire import jobs
from quire.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and not n.startswith("_") and list(inspect.signature(f).parameters)[:2]
                  == ["spark", "data_dir"] and n not in ("warehouse_models", "entry_version"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quire", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(f"quire-{args.job}", master=args.master)
    getattr(jobs, args.job)(spark, args.data_dir).show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
