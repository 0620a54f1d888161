"""Command-line entry point for the layered sensor pipeline.

    python -m uvlake.streaming.cli --input PATH --raw PATH --enriched PATH \\
        --curated PATH --checkpoints PATH [--delay "2 minutes"] [--window 60] \\
        [--max-files 1000] [--format parquet] [--option NAME=VALUE] [--available-now]

Without ``--available-now`` the three layers run continuously until stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from uvlake.session import SESSION_DEFAULTS, apply_runtime_defaults
from uvlake.streaming.runner import await_all
from uvlake.streaming.telemetry import DEFAULT_DELAY, start_layered_pipeline


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Raw, enriched and curated sensor layers")
    parser.add_argument("--input", required=True, help="message source folder")
    parser.add_argument("--raw", required=True, help="raw archive location")
    parser.add_argument("--enriched", required=True, help="enriched table location")
    parser.add_argument("--curated", required=True, help="curated table location")
    parser.add_argument("--checkpoints", required=True, help="checkpoint root, one per layer")
    parser.add_argument("--delay", default=DEFAULT_DELAY, help="watermark delay")
    parser.add_argument("--window", type=int, default=60, help="window length in seconds")
    parser.add_argument("--spread", type=int, default=None,
                        help="partitions to parse each micro-batch over")
    parser.add_argument("--max-files", type=int, default=1000,
                        help="files that one micro-batch takes at most")
    parser.add_argument("--format", default="parquet", help="format of the message source")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE",
                        help="reader option of the message source; may be repeated")
    parser.add_argument("--curated-from", choices=["enriched", "messages"], default="enriched",
                        help="source of the curated layer")
    parser.add_argument("--available-now", action="store_true",
                        help="process what is available, then stop")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parse_args(argv)
    spark = spark or (SparkSession.builder.appName("uvlake-sensor-pipeline")
                      .config(map=SESSION_DEFAULTS).getOrCreate())
    apply_runtime_defaults(spark)
    queries = start_layered_pipeline(
        spark, args.input, args.raw, args.enriched, args.curated, args.checkpoints,
        delay=args.delay, window_seconds=args.window, available_now=args.available_now,
        spread=args.spread, curated_from=args.curated_from,
        max_files=args.max_files, source_format=args.format,
        options=dict(option.split("=", 1) for option in args.option))
    await_all(queries)


if __name__ == "__main__":
    main()
