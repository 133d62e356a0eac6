"""Run the whole job from the command line.

    python -m tickweave --env.type table  --tables DIR --out DIR
    python -m tickweave --env.type stream --price DIR --tx DIR --out DIR --state DIR

``table`` joins the stored feeds of a tables folder and writes the text lines
in hourly folders. ``stream`` reads the two feeds as file streams (new files
as they land), joins them as windows close, and keeps its offsets and open
windows in the state folder, so a restarted run resumes where it stopped;
``--once`` processes what is there and flushes the windows still open.
The mode is read as a launch reads ``env.type``: upper-cased, STREAM by
default, anything else refused.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tickweave.operators.launch import DEFAULT_MODE, MODES
from tickweave.session import prepare


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tickweave", description=__doc__.split("\n")[0])
    parser.add_argument("--env.type", dest="mode", default=DEFAULT_MODE)
    parser.add_argument("--tables", help="folder of stored tables (table mode)")
    parser.add_argument("--price", help="folder the price feed lands in (stream mode)")
    parser.add_argument("--tx", help="folder the transaction feed lands in (stream mode)")
    parser.add_argument("--out", required=True, help="output folder of text lines")
    parser.add_argument("--state", help="shared folder for offsets and open windows")
    parser.add_argument("--trigger", default="500 milliseconds")
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)
    args.mode = args.mode.upper()
    if args.mode not in MODES:
        parser.error(f"unknown env.type {args.mode!r}; expected one of {', '.join(MODES)}")
    return args


def run_table(spark: SparkSession, args: argparse.Namespace) -> None:
    from tickweave.plans import minute_join
    from tickweave.sinks import text
    rows = minute_join.minute_price_tx_join(spark, args.tables)
    lines = text.with_writing_hour_bucket(rows).withColumn("value", text.render(rows))
    text.write_lines(lines, args.out)


def run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    from tickweave.sinks import text
    from tickweave.sources import streams
    from tickweave.streaming import minute_join_stream as MS
    engine = MS.MinuteJoinStream(spark, f"{args.state}/windows", sinks=(text.step_files(args.out),))
    prices = MS.decoded_stream(streams.read_feed_files(spark, args.price, files_per_batch=1),
                               "price")
    txs = MS.decoded_stream(streams.read_feed_files(spark, args.tx, files_per_batch=1), "tx")
    query = MS.start(engine, prices, txs, f"{args.state}/checkpoint", available_now=args.once,
                     processing_time=None if args.once else args.trigger)
    query.awaitTermination()
    if args.once:
        engine.flush()


def main(argv: list[str] | None = None) -> None:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = prepare(SparkSession.builder.appName("tickweave").getOrCreate())
    if args.mode == "TABLE":
        run_table(spark, args)
    else:
        run_stream(spark, args)


if __name__ == "__main__":
    main()
