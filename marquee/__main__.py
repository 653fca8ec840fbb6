"""Run one job by name and write its result: ``python -m marquee JOB DATA_DIR OUT_DIR``.

Jobs are the public functions of ``marquee.plans`` modules that take
``(spark, data_dir)``. The result is written to OUT_DIR as Parquet (default)
or as a report CSV folder, replacing what was there. Suitable for
``spark-submit``; the session comes from the submit settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import catalog, landing, learning, loads, monitoring, network
from marquee.sources.report_csv import write_report_csv

MODULES = (catalog, landing, learning, loads, monitoring, network)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plans modules whose first two parameters are (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__)
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir", help="folder holding listings.parquet and the other tables")
    parser.add_argument("out_dir", help="folder for the result, replaced if present")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marquee-{args.job}").getOrCreate()
    result = known[args.job](spark, args.data_dir)
    if args.format == "csv":
        write_report_csv(result, args.out_dir)
    else:
        result.write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
