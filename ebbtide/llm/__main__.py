"""Run a corpus query on a directory of Parquet tables and write the result to a new directory."""

import argparse
import inspect

from pyspark.sql import SparkSession

from ebbtide.llm import queries


def main() -> None:
    """Run a query in a SparkSession configured by the environment (e.g. spark-submit)."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="python -m ebbtide.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("ebbtide").getOrCreate()
    queries_by_name[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
