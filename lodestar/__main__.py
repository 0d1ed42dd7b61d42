"""Run a ready-made query from the command line.

    python -m lodestar QUERY TABLES_DIR [--output FOLDER] [--show N]

QUERY is the name of a function in lodestar.plans.projects, .houses or .listings,
for example project_outliers_fixed_centres. Without --output the first rows are
printed; with it the result is written there as Parquet.
"""

import argparse
import inspect

from pyspark.sql import SparkSession

from lodestar.plans import houses, listings, projects

MODULES = (projects, houses, listings)


def find_query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and not name.startswith("_") and inspect.isfunction(fn) and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"no ready-made query named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lodestar", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    query = find_query(args.query)
    spark = SparkSession.builder.appName(f"lodestar-{args.query}").getOrCreate()
    result = query(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
