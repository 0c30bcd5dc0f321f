"""Command line: ``spark-submit -m lakeforge <command> ...`` or ``python -m lakeforge``.

Commands mirror the layer jobs:

  bronze  OUT [--scale N]         write seeded synthetic CSV tables (sizes × N)
  silver  BRONZE_CSV SILVER        clean a bronze CSV folder into silver
  gold    SILVER GOLD              build gold from silver
  refresh RAW ROOT                 raw Parquet folder → ROOT/silver, ROOT/gold and the quality gate
  quality SILVER GOLD              run the quality gate; exit status 1 on the first failure
  report  GOLD                    show the three business reports from stored gold
  query   NAME RAW [--rows N]      run a named query over a raw Parquet folder and show it
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeforge")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("bronze")
    b.add_argument("out")
    b.add_argument("--scale", type=float, default=1.0)
    b.add_argument("--seed", type=int, default=42)
    s = sub.add_parser("silver")
    s.add_argument("bronze")
    s.add_argument("silver")
    g = sub.add_parser("gold")
    g.add_argument("silver")
    g.add_argument("gold")
    r = sub.add_parser("refresh")
    r.add_argument("raw")
    r.add_argument("root")
    q = sub.add_parser("quality")
    q.add_argument("silver")
    q.add_argument("gold")
    t = sub.add_parser("report")
    t.add_argument("gold")
    n = sub.add_parser("query")
    n.add_argument("name")
    n.add_argument("raw")
    n.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lakeforge-{args.command}").getOrCreate()
    from lakeforge.operators import quality
    from lakeforge.plans import bronze, gold_reports, jobs, layers

    if args.command == "bronze":
        d = bronze.BronzeSizes()
        k = args.scale
        sizes = bronze.BronzeSizes(
            n_customers=int(d.n_customers * k), n_products=int(d.n_products * k), n_orders=int(d.n_orders * k),
            n_movements=int(d.n_movements * k), n_readings=int(d.n_readings * k), n_downtime=int(d.n_downtime * k),
        )
        bronze.populate_bronze(spark, args.out, sizes, args.seed).show()
    elif args.command == "silver":
        layers.write_silver_from_csv(spark, args.bronze, args.silver)
    elif args.command == "gold":
        layers.gold_refresh(spark, args.silver, args.gold).show()
    elif args.command == "refresh":
        counts, failure = layers.layer_refresh(spark, args.raw, args.root)
        counts.show(20, False)
        if failure:
            print(failure)
            return 1
    elif args.command == "quality":
        report = layers.quality_report(spark, args.silver, args.gold)
        try:
            quality.quality_gate(report)
        except quality.QualityGateError as err:
            print(err)
            return 1
        print("All quality checks passed.")
    elif args.command == "report":
        gold_reports.gold_reports(spark, args.gold, jobs.DEFAULT_AS_OF).orderBy("report", "position").show(1000, False)
    elif args.command == "query":
        getattr(jobs, args.name)(spark, args.raw).show(args.rows, False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
