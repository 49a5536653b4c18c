"""Command line: build the dossier and document for one order, or for the whole book.

    python -m ledgerlens.cli order  --tables DIR --order 20190505100230101434 --out DIR
    python -m ledgerlens.cli book   --tables DIR --out DIR [--batches N]
"""

from __future__ import annotations

import argparse
import os


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    sub = parser.add_subparsers(dest="command", required=True)
    one = sub.add_parser("order", help="dossier and document for one order number")
    one.add_argument("--tables", required=True, help="folder holding <table>.parquet sources")
    one.add_argument("--order", required=True, help="order number (trimmed, compared as text)")
    one.add_argument("--out", required=True, help="output folder for cells and the document")
    one.add_argument("--master", default=None)
    book = sub.add_parser("book", help="resumable dossier run over the whole order book")
    book.add_argument("--tables", required=True)
    book.add_argument("--out", required=True)
    book.add_argument("--batches", type=int, default=16)
    book.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    from ledgerlens.session import build_session

    spark = build_session(args.master or os.environ.get("SPARK_MASTER", "local[*]"))
    if args.command == "order":
        from ledgerlens import jobs
        from ledgerlens.plans.dossier import write_cells

        cells = jobs.dossier_single_order(spark, args.tables, args.order, os.path.join(args.out, "documents"))
        write_cells(cells, os.path.join(args.out, "cells"), mode="overwrite")
        print(f"{cells.count()} cells for order {args.order.strip()!r}")
    else:
        from ledgerlens.plans.book_run import run_book
        from ledgerlens.sources.tables import load_sources

        done = run_book(load_sources(spark, args.tables), args.out, args.batches)
        print(f"{done} batches committed")
    spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
