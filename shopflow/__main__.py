"""Run one named query, or ingest delivered folders of raw files.

    python -m shopflow QUERY TABLES_DIR [--out PATH] [--show N] [--master URL]
    python -m shopflow ingest FOLDERS --store STORE [--date-format dd/MM/yyyy]

Without ``--out`` the first rows are printed; with it the full result is
written as Parquet to PATH. ``python -m shopflow --list`` lists the queries.
A query's own parameters are options, such as ``--category`` of
``filtered_dashboard``; an empty value means no filter. ``ingest`` applies all
folders below FOLDERS that STORE has not seen yet and prints the record of
each; the store is created when it is new.
"""

from __future__ import annotations

import argparse
import inspect

from shopflow import jobs
from shopflow.plans.drops import ingest_drops
from shopflow.session import build_session
from shopflow.sources.drops import read_drop_folders
from shopflow.sources.store import TableStore


def available() -> dict:
    """Public job functions of (spark, tables_dir), by name; further parameters have defaults."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        first, more = list(inspect.signature(fn).parameters)[:2], list(inspect.signature(fn).parameters.values())[2:]
        if (not name.startswith("_") and fn.__module__ == jobs.__name__ and first == ["spark", "tables_dir"]
                and all(p.default is not p.empty for p in more)):
            out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shopflow", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args, rest = parser.parse_known_args(argv)
    queries = available()
    if args.list or not args.query:
        for name, fn in sorted(queries.items()):
            print(f"{name:32} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.query not in {*queries, "ingest"} or not args.tables_dir:
        parser.error("give a query from --list, or ingest, and a folder")
    own = argparse.ArgumentParser(prog=f"python -m shopflow {args.query}")
    if args.query == "ingest":
        own.add_argument("--store", required=True)
        own.add_argument("--date-format")
    else:
        for name, parameter in list(inspect.signature(queries[args.query]).parameters.items())[2:]:
            own.add_argument(f"--{name}", default=parameter.default)
    options = {name: value or None for name, value in vars(own.parse_args(rest)).items()}
    spark = build_session(args.master)
    if args.query == "ingest":
        df = ingest_drops(TableStore(spark, options["store"]), read_drop_folders(spark, args.tables_dir, options["date_format"]))
    else:
        df = queries[args.query](spark, args.tables_dir, **options)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
