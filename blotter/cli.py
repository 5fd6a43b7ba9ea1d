"""Command-line entry for the report jobs.

Each sub-command takes an incident extract (CSV with headers, or Parquet; a file or a folder),
loads it as every job does, and writes its report files:

* ``count <input> <column[,column]> <preview_dir> [export_dir] [--ascending]``
* ``firearm <input> <text_dir> <csv_dir>``
* ``years-ago <input> <preview_dir> [export_dir]``
* ``arrests <input> <year|all> <text_dir> [counts_csv_dir] [rate_csv_dir]``
* ``model <input> <arrest|type|top_type> <naive_bayes|random_forest> [model_dir]``
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from blotter.plans import models, reports


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blotter")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("count", help="incidents per value of a column")
    p.add_argument("input"), p.add_argument("column"), p.add_argument("preview"), p.add_argument("export", nargs="?")
    p.add_argument("--ascending", action="store_true", help="smallest counts first")
    p = sub.add_parser("firearm", help="incidents mentioning FIREARM per year")
    p.add_argument("input"), p.add_argument("text"), p.add_argument("csv")
    p = sub.add_parser("years-ago", help="incidents of the year five years ago")
    p.add_argument("input"), p.add_argument("preview"), p.add_argument("export", nargs="?")
    p.add_argument("--as-of", default=None), p.add_argument("--years-back", type=int, default=5)
    p = sub.add_parser("arrests", help="arrest counts for a year or all years")
    p.add_argument("input"), p.add_argument("year"), p.add_argument("text")
    p.add_argument("counts_csv", nargs="?"), p.add_argument("rate_csv", nargs="?")
    p = sub.add_parser("model", help="train and score a classifier, print its test scores")
    p.add_argument("input"), p.add_argument("task", choices=sorted(models.TASKS))
    p.add_argument("estimator", choices=sorted(models.ESTIMATORS)), p.add_argument("model_dir", nargs="?")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"blotter-{args.command}").getOrCreate()
    if args.command == "count":
        reports.run_count_by_column_report(spark, args.input, args.column, args.preview, args.export, ascending=args.ascending)
    elif args.command == "firearm":
        reports.run_firearm_counts_report(spark, args.input, args.text, args.csv)
    elif args.command == "years-ago":
        reports.run_incidents_years_ago_report(spark, args.input, args.preview, args.export, args.years_back, args.as_of)
    elif args.command == "arrests":
        reports.run_arrest_report(spark, args.input, args.year, args.text, args.counts_csv, args.rate_csv)
    else:
        row = models.run_model_job(spark, args.input, args.task, args.estimator, args.model_dir).collect()[0]
        print(f"accuracy {row['accuracy']:.6f}  weighted_f1 {row['weighted_f1']:.6f}")


if __name__ == "__main__":
    main()
