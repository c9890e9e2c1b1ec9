"""Command line: ``python -m eventlens <job> [options]``.

The session is created with the cluster's own settings (``spark-submit``
supplies master, memory and the shared checkpoint folder).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from eventlens import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventlens")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("parse-behaviors", help="parse a behaviour log with a quarantine")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--format", default="parquet", choices=["parquet", "text"])
    p.add_argument("--fail-fast", action="store_true")

    p = sub.add_parser("hot-items-report", help="top items per sliding window, printed")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine")
    p.add_argument("--format", default="text", choices=["parquet", "text"])
    p.add_argument("--top", type=int, default=3)

    p = sub.add_parser("shop-report", help="traffic, purchase funnel or next viewed items of a behaviour log")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--report", required=True, choices=["traffic", "funnel", "next-items"])
    p.add_argument("--format", default="parquet", choices=["parquet", "text"])

    p = sub.add_parser("visits", help="visits of a click feed, or what searches led to")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--report", default="visits", choices=["visits", "searches"])

    p = sub.add_parser("word-count", help="running word counts as text lines")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--label")
    p.add_argument("--format", default="text", choices=["parquet", "text"])

    p = sub.add_parser("sample-running-totals", help="global running sum and count")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("keyed-late-routing", help="on-time and late 'key millis' records")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--late-output", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--format", default="parquet", choices=["parquet", "text"])

    p = sub.add_parser("sensor-alerts", help="temperature alert lines")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--rule", default="rising", choices=["rising", "above_baseline"])

    p = sub.add_parser("channel-timer-average", help="timer averages as text lines")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"eventlens-{args.job}").getOrCreate()
    if args.job == "parse-behaviors":
        jobs.parse_behaviors_job(spark, args.input, args.output, args.quarantine, args.format,
                                 args.fail_fast)
    elif args.job == "hot-items-report":
        jobs.hot_items_report_job(spark, args.input, args.output, args.quarantine, args.format,
                                  args.top)
    elif args.job == "shop-report":
        jobs.shop_report_job(spark, args.input, args.output, args.quarantine, args.report, args.format)
    elif args.job == "visits":
        jobs.visits_job(spark, args.input, args.output, args.report)
    elif args.job == "word-count":
        jobs.word_count_job(spark, args.input, args.output, args.label, args.format)
    elif args.job == "sample-running-totals":
        jobs.sample_running_totals_job(spark, args.input, args.output)
    elif args.job == "keyed-late-routing":
        jobs.keyed_late_routing_job(spark, args.input, args.output, args.late_output,
                                    args.quarantine, args.format)
    elif args.job == "sensor-alerts":
        jobs.sensor_alerts_job(spark, args.input, args.output, rule=args.rule)
    elif args.job == "channel-timer-average":
        jobs.channel_timer_average_job(spark, args.input, args.output)


if __name__ == "__main__":
    main()
