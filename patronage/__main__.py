"""Run a job from the command line or with spark-submit.

    python -m patronage <job> <tables_dir> [--output DIR]

Jobs: loyalty_batch, delivery_batch, subscription_batch (write every result
of an area), delivery_load (write the cleaned delivery tables and what could
not be read), clean_order_items, clean_deliveries, loyalty_customer_summary,
delivery_order_facts, runner_performance_summary, merge_customer_ids,
subscription_payments, order_profit (write one table), the streams customer_points_stream,
daily_revenue_stream, order_volume_by_hour_stream, runner_deliveries_stream,
order_status_stream, clean_order_items_stream, current_plan_stream, and
current_plan_upsert.  Streams and upserts keep their state under the
session's ``spark.checkpoint.dir``; each run processes the files that arrived
since the last one.  The job's result (row counts or the current table) is
printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from patronage.plans import batch, billing, customer_value, delivery_accounts, delivery_load
from patronage.streaming import jobs as streams
from patronage.streaming import order_status

WRITING_JOBS = {
    "clean_order_items": batch.write_clean_order_items,
    "clean_deliveries": batch.write_clean_deliveries,
    "loyalty_batch": batch.loyalty_batch,
    "delivery_batch": batch.delivery_batch,
    "subscription_batch": batch.subscription_batch,
    "loyalty_customer_summary": batch.write_loyalty_customer_summary,
    "delivery_order_facts": batch.write_delivery_order_facts,
    "runner_performance_summary": batch.write_runner_performance_summary,
    "delivery_load": delivery_load.delivery_load,
    "merge_customer_ids": customer_value.write_merged_customer_ids,
    "subscription_payments": billing.write_subscription_payments,
    "order_profit": delivery_accounts.write_order_profit,
}

STATE_JOBS = {
    "customer_points_stream": streams.run_customer_points_stream,
    "daily_revenue_stream": streams.run_daily_revenue_stream,
    "order_volume_by_hour_stream": streams.run_order_volume_by_hour_stream,
    "runner_deliveries_stream": streams.run_runner_deliveries_stream,
    "order_status_stream": order_status.run_order_status_stream,
    "clean_order_items_stream": streams.run_clean_order_items_stream,
    "current_plan_stream": streams.run_current_plan_stream,
    "current_plan_upsert": streams.run_current_plan_upsert,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="patronage", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(WRITING_JOBS) + sorted(STATE_JOBS))
    parser.add_argument("tables_dir", help="folder with one <table>.parquet per input table")
    parser.add_argument("--output", help="output folder of a writing job (default: under spark.checkpoint.dir)")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"patronage {args.job}").getOrCreate()
    if args.job in WRITING_JOBS:
        result = WRITING_JOBS[args.job](spark, args.tables_dir, args.output)
    else:
        if args.output:
            parser.error("--output applies to writing jobs only")
        result = STATE_JOBS[args.job](spark, args.tables_dir)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
