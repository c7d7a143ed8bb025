"""Command line: ``python -m paddock <job> <tables_dir> [--set NAME=VALUE] [--out PATH] [--master URL] [--show N]``.

Runs one job of :mod:`paddock.jobs` over a folder of landed feeds. ``--set`` gives the
job's own parameters, such as ``--set season=2019 --set after=10``. With ``--out``
the result is written there as Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from paddock import jobs
from paddock.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]}


def job_options(job, settings: list[str]) -> dict:
    """Keyword arguments of a job from ``name=value`` texts; whole numbers where the job's default is one."""
    own = {name: p.default for name, p in list(inspect.signature(job).parameters.items())[2:]}
    found = {}
    for setting in settings:
        name, given, value = setting.partition("=")
        if not given or name not in own:
            raise ValueError(f"{setting!r} is not among this job's parameters: {', '.join(own) or 'none'}")
        found[name] = int(value) if isinstance(own[name], int) else value
    return found


def main(argv=None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="paddock", description="Run one racing analytics job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir", help="folder holding circuits.parquet … qualifying.parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from the cluster")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    options = job_options(known[args.job], args.set)
    spark = build_session(f"paddock-{args.job}", master=args.master)
    df = known[args.job](spark, args.tables_dir, **options)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
