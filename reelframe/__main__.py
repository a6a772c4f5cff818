"""Command line: list the jobs, or run one over a delivery folder.

    python -m reelframe list
    python -m reelframe run genre_trend --data /path/to/delivery --show 20
    python -m reelframe run top_titles --data /path/to/delivery --out /path/out --format csv
    python -m reelframe run rated_episodes --data /path/to/delivery --explain
    python -m reelframe run top_titles --data /path/to/delivery --set title_type=tvSeries --set k=10 --show 10

``--data`` is a folder holding ``titles.parquet``, ``episode_links.parquet``,
``episode_ratings.parquet`` and ``rating_updates.parquet``; the first three may
be CSV or tab-separated files instead (``titles.csv``, ``episode_links-1.tsv``).
``--set`` gives a parameter of the job's query; a value that reads as JSON, such as
a number or ``["Drama","Comedy"]``, is taken as that, else as text.  Cleaned inputs
and job outputs are kept under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json
import sys

from reelframe.jobs import JOBS
from reelframe.session import build_session
from reelframe.sources.sinks import write_table


def _control(text: str) -> tuple[str, object]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"write name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelframe")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="delivery folder")
    run.add_argument("--set", type=_control, action="append", default=[], metavar="NAME=VALUE",
                     help="a parameter of the job's query")
    run.add_argument("--out", help="write the result to this new folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--explain", action="store_true", help="print the formatted physical plan")
    run.add_argument("--master", help="Spark master (default: the environment's)")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0

    spark = build_session(f"reelframe-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.data, **dict(args.set))
    if args.explain:
        result.explain("formatted")
    if args.out:
        write_table(result, args.out, fmt=args.format)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show and not args.explain:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
