"""Run one job from the command line and write its result.

    python -m bobbin accounts.supplier_ledger_statement <base_dir> --out <path> [--format csv]
    spark-submit bobbin/__main__.py production.wip_by_lot <base_dir> --out <path>

The job is ``<module>.<function>`` of ``bobbin.plans`` or ``bobbin.streaming.jobs``
(``streaming.<function>``), called as ``function(spark, base_dir)``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from bobbin.sources.csv import write_csv_export


def resolve(name: str):
    module, _, func = name.rpartition(".")
    package = "bobbin.streaming.jobs" if module == "streaming" else f"bobbin.plans.{module}"
    return getattr(importlib.import_module(package), func)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="bobbin", description=__doc__.splitlines()[0])
    ap.add_argument("job", help="module.function, for example accounts.supplier_ledger_statement")
    ap.add_argument("base_dir", help="folder holding one <table>.parquet per table")
    ap.add_argument("--out", help="where to write the result; prints a sample when omitted")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"bobbin {args.job}").getOrCreate()
    df = resolve(args.job)(spark, args.base_dir)
    if args.out is None:
        df.show(20, truncate=False)
    elif args.format == "csv":
        write_csv_export(df, args.out)
    else:
        df.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
