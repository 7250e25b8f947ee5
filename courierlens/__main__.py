"""Command line: run one report over a folder of source tables.

    python -m courierlens --list
    python -m courierlens REPORT ROOT [--as-of TS] [--show N] [--output PATH] [--target PATH]
"""

from __future__ import annotations

import argparse
import inspect

from courierlens.catalog import REPORTS
from courierlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courierlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <source>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    parser.add_argument("--as-of", dest="as_of", help="report clock 'YYYY-MM-DD HH:MM:SS'; 'now' reads the clock")
    parser.add_argument("--target", help="folder for the refresh tables (refresh_all)")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        for name in REPORTS:
            build = REPORTS[name].build
            module = inspect.getmodule(build)
            transform = getattr(module, build.__name__.removeprefix("build_"), None)
            doc = inspect.getdoc(transform) or inspect.getdoc(build) or ""
            print(f"{name:36s} {doc.splitlines()[0] if doc else ''}")
        return
    spark = build_session(args.master)
    if args.report == "refresh_all" and args.target:
        from courierlens.plans.refresh import refresh_all

        df = refresh_all(spark, args.root, args.target, None if args.as_of == "now" else args.as_of or None)
    else:
        build = REPORTS[args.report].build
        kwargs = {}
        if args.as_of and "as_of" in inspect.signature(build).parameters:
            kwargs["as_of"] = None if args.as_of == "now" else args.as_of
        df = build(spark, args.root, **kwargs)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(df.count(), "rows")
    spark.stop()


if __name__ == "__main__":
    main()
