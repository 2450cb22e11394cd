"""Command line: run the layered refresh, take in a new delivery, or run one job, on a Spark session.

    python -m stratal refresh --landing /landing/f1 --root /shared/lake --name prod
    python -m stratal update --landing /landing/f1-late --root /shared/lake --name prod
    python -m stratal job top_race_winners --tables /data/feeds --out /data/out/top_race_winners
    python -m stratal list

Submit the same module with ``spark-submit`` to run on a cluster; the
session's own configuration (master, checkpoint folder, partitions) applies.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from stratal.plans.racing import jobs
from stratal.plans.racing.audits import audit_all_layers
from stratal.plans.racing.refresh import refresh
from stratal.plans.racing.updates import delivered_tables, update_layers
from stratal.specs import Layers


def job_names() -> list[str]:
    """Jobs that take (spark, folder of landed tables)."""
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params == ["spark", "folder"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stratal")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="landing folder -> raw, bronze, silver, gold, then audit")
    u = sub.add_parser("update", help="take a new delivery into the layers, changing only what it touches, then audit")
    for p in (r, u):
        p.add_argument("--landing", required=True)
        p.add_argument("--root", required=True, help="storage root of the layer namespaces")
        p.add_argument("--name", default="main", help="suffix of the layer namespace names")
        p.add_argument("--fail-on-audit", action="store_true")
        p.add_argument("--standings", action="store_true", help="the championship-standing feeds are delivered too")
        p.add_argument("--format", default="parquet", help="table format of all layers")
    j = sub.add_parser("job", help="run one job on a folder of NAME.parquet tables")
    j.add_argument("name", choices=job_names())
    j.add_argument("--tables", required=True)
    j.add_argument("--out", required=True, help="Parquet output path")
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = SparkSession.builder.appName("stratal").getOrCreate()
    if args.command in ("refresh", "update"):
        layers = Layers.under(args.root.rstrip("/"), args.name)
        if args.command == "refresh":
            refresh(spark, args.landing, layers, include_standings=args.standings, fmt=args.format)
        else:
            update_layers(spark, delivered_tables(spark, args.landing), layers, args.format)
        audit_all_layers(spark, layers, fail=args.fail_on_audit, include_standings=args.standings).show(200, truncate=False)
    else:
        getattr(jobs, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
