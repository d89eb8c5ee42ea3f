"""Rebuild the nine Bronze, Silver and Gold tables from a folder of raw CSV deliveries."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from orderlake.features.spec import DEFAULT_SPEC, FeatureSpec
from orderlake.plans.medallion import refresh
from orderlake.sources.framing import LINE_BY_LINE, FramingConfig
from orderlake.sources.lake import Lake


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    add_arg = parser.add_argument
    add_arg(
        "raw",
        help="folder with the orders_header, orders_detail, customers and products files",
    )
    add_arg("lake", help="folder under which the three layers are stored")
    add_arg(
        "--channel",
        default=DEFAULT_SPEC.channel,
        help="the channel that the features describe",
    )
    add_arg(
        "--months",
        type=int,
        default=DEFAULT_SPEC.months,
        help="length of the trailing window",
    )
    add_arg(
        "--as-of",
        type=date.fromisoformat,
        help="its last day; by default the latest order's",
    )
    add_arg(
        "--strict", action="store_true", help="stop on any bad header, line or value"
    )
    add_arg(
        "--by-name",
        action="store_true",
        help="match columns by name; quarantine bad lines",
    )
    add_arg(
        "--line-by-line", action="store_true", help="let no quoted field span lines"
    )
    add_arg(
        "--resume",
        action="store_true",
        help="keep layers already built from the same files",
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("orderlake").getOrCreate()
    refresh(
        args.raw,
        Lake(spark, args.lake),
        FeatureSpec(args.channel, args.months, args.as_of),
        strict=args.strict,
        by_name=args.by_name,
        framing=LINE_BY_LINE if args.line_by_line else FramingConfig(),
        resume=args.resume,
        on_layer=lambda layer: print(f"{layer} is in place", flush=True),
    )


if __name__ == "__main__":
    main()
