"""Run one query over a table folder: ``python -m kestrel QUERY BASE_DIR``.

Prints the first rows, or with ``--out`` writes the whole result as Parquet
to a folder that must not exist yet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from kestrel.plans.registry import find_query


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kestrel", description=__doc__)
    parser.add_argument("query", help="query name, such as country_category_report")
    parser.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"kestrel-{args.query}").getOrCreate()
    df = find_query(args.query)(spark, args.base_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
