"""Command line: run a whole migration into a folder of delimited files.

    python -m carryover --tables /data/tenant --out /exports/tenant [--mask] [--all-profiles]
                        [--no-attachments] [--resume] [--statuses 1,2,4,9] [--changed-after 2020-08-31]
                        [--tenant 1]

Prints one line per file written with its row count.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from carryover.options import MigrationOptions
from carryover.plans import bundle
from carryover.plans.run import MigrationRun
from carryover.session import with_recommended_conf


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="carryover", description="Run a recruiting-data migration.")
    p.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    p.add_argument("--out", required=True, help="folder receiving the export files")
    p.add_argument("--mask", action="store_true", help="mask personal fields for a test load")
    p.add_argument("--all-profiles", action="store_true", help="turn the cohort filter off")
    p.add_argument("--no-attachments", action="store_true", help="leave out the attachment manifest")
    p.add_argument("--resume", action="store_true", help="keep files an earlier attempt completed")
    p.add_argument("--statuses", default="1,2,4,9", help="requisition statuses of the cohort")
    p.add_argument("--changed-after", default="2020-08-31", help="status-change cutoff (a date or date-time)")
    p.add_argument("--tenant", type=int, default=1, help="organisation id of the tenant in the mail store")
    return p.parse_args(argv)


def options_from(args: argparse.Namespace) -> MigrationOptions:
    return MigrationOptions(
        statuses=tuple(int(s) for s in args.statuses.split(",") if s.strip()),
        changed_after=datetime.fromisoformat(args.changed_after) if args.changed_after else None,
        tenant_organization_id=args.tenant,
        mask=args.mask,
        cohort_filter=not args.all_profiles,
        attachments=not args.no_attachments,
    )


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = with_recommended_conf(SparkSession.builder.appName("carryover")).getOrCreate()
    run = MigrationRun.open(spark, args.tables, options_from(args))
    for row in bundle.run_bundle(run, args.out, resume=args.resume).collect():
        print(f"{row['output']}\t{row['row_count']}")


if __name__ == "__main__":
    main()
