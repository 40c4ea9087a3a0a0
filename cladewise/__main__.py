"""Command line: ``python -m cladewise <job> [options]`` (also usable with ``spark-submit``).

Jobs::

    ingest     OCCURRENCES... --sightings-out DIR [--sample-out DIR] [--sample-size N]
    relatives  SIGHTINGS RELATIVES_OUT [--malformed-out DIR] [--pool congeneric|all] [--up-to RANK]
               [--format text|parquet] [--on-malformed drop|fail] [--counts-out DIR]
               [--skew adaptive|salt]
    reports    LISTING LEVELS_OUT NO_RELATIVES_OUT [--malformed-out DIR] [--format text|parquet]
    pipeline   OCCURRENCES RELATIVES_OUT LEVELS_OUT NO_RELATIVES_OUT [--pool congeneric|all]
               [--counts-out DIR] [--skew adaptive|salt]
    stream-ingest     SOURCE_DIR OUTPUT_DIR CHECKPOINT_DIR
    stream-counts     SOURCE_DIR TABLE_DIR CHECKPOINT_DIR
    stream-relatives  SOURCE_DIR TABLE_DIR CHECKPOINT_DIR [--malformed-out DIR]
    stream-reports    SOURCE_DIR TABLE_DIR CHECKPOINT_DIR

Streaming jobs process the files present and stop (the default) or keep
running with ``--every "1 minute"``.
"""

from __future__ import annotations

import argparse
import sys

from cladewise.plans import jobs
from cladewise.session import build_session
from cladewise.streaming import jobs as streaming


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cladewise", description=__doc__.split("\n")[0])
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    p.add_argument("--shuffle-partitions", type=int, default=None)
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("ingest", help="occurrence Parquet to sightings text and sample")
    s.add_argument("occurrences", nargs="+")
    s.add_argument("--sightings-out", required=True)
    s.add_argument("--sample-out")
    s.add_argument("--sample-size", type=int, default=1000)

    s = sub.add_parser("relatives", help="sightings text to the relatives listing")
    s.add_argument("sightings")
    s.add_argument("relatives_out")
    s.add_argument("--malformed-out")
    s.add_argument("--format", default="text", choices=["text", "parquet"])
    s.add_argument("--pool", default="congeneric", choices=["congeneric", "all"])
    s.add_argument("--up-to", default=None)
    s.add_argument("--on-malformed", default="drop", choices=["drop", "fail"])
    s.add_argument("--counts-out", default=None, help="where to keep the per-lineage counts table")
    s.add_argument("--skew", default="adaptive", choices=["adaptive", "salt"],
                   help="split hot join keys by adaptive execution or by explicit salting")

    s = sub.add_parser("reports", help="relatives listing to the level-count and no-relatives files")
    s.add_argument("listing")
    s.add_argument("levels_out")
    s.add_argument("no_relatives_out")
    s.add_argument("--malformed-out")
    s.add_argument("--format", default="text", choices=["text", "parquet"])

    s = sub.add_parser("pipeline", help="occurrences to listing and reports")
    s.add_argument("occurrences")
    s.add_argument("relatives_out")
    s.add_argument("levels_out")
    s.add_argument("no_relatives_out")
    s.add_argument("--pool", default="congeneric", choices=["congeneric", "all"])
    s.add_argument("--counts-out", default=None, help="where to keep the per-lineage counts table")
    s.add_argument("--skew", default="adaptive", choices=["adaptive", "salt"],
                   help="split hot join keys by adaptive execution or by explicit salting")

    stream_help = {
        "stream-ingest": "append arriving occurrence files to the sightings text",
        "stream-counts": "keep per-lineage sighting counts of arriving occurrence files",
        "stream-relatives": "keep every lineage's closest relative as sightings files arrive",
        "stream-reports": "keep the level counts of arriving relatives listing files",
    }
    for name, text in stream_help.items():
        s = sub.add_parser(name, help=text)
        s.add_argument("source_dir")
        s.add_argument("output")
        s.add_argument("checkpoint")
        s.add_argument("--pattern", default=None, help="only files whose name matches this glob")
        s.add_argument("--format", default=None, help="input format (default: parquet or text)")
        s.add_argument("--max-files-per-trigger", type=int, default=None)
        s.add_argument("--every", default=None, help='keep running, one batch per interval ("1 minute")')
        if name == "stream-relatives":
            s.add_argument("--malformed-out", help="folder for the lines that cannot be read, with reasons")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.job == "ingest":
        jobs.ingest_job(spark, args.occurrences, args.sightings_out, args.sample_out, args.sample_size)
    elif args.job == "relatives":
        jobs.closest_relative_job(spark, args.sightings, args.relatives_out, args.malformed_out,
                                  fmt=args.format, pool=args.pool, up_to=args.up_to,
                                  on_malformed=args.on_malformed, counts_out=args.counts_out,
                                  skew=args.skew)
    elif args.job == "reports":
        jobs.reports_job(spark, args.listing, args.levels_out, args.no_relatives_out, fmt=args.format,
                         malformed_out=args.malformed_out)
    elif args.job == "pipeline":
        jobs.pipeline_job(spark, args.occurrences, args.relatives_out, args.levels_out,
                          args.no_relatives_out, pool=args.pool, counts_out=args.counts_out,
                          skew=args.skew)
    else:
        trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
        spark.streams.resetTerminated()
        running = _start_streams(spark, args, trigger)
        spark.streams.awaitAnyTermination()  # a failure of either stream ends the job
        for query in running:
            query.awaitTermination()
    return 0


def _start_streams(spark, args, trigger):
    if args.job in ("stream-ingest", "stream-counts"):
        fmt = args.format or "parquet"
        reader = spark.read.format(fmt)
        if args.pattern:
            reader = reader.option("pathGlobFilter", args.pattern)
        schema = reader.load(args.source_dir).schema
        source = streaming.file_stream(spark, args.source_dir, schema, fmt, args.pattern,
                                       args.max_files_per_trigger)
        start = streaming.start_ingest if args.job == "stream-ingest" else streaming.start_species_counts
        return [start(source, args.output, args.checkpoint, trigger)]
    lines = streaming.line_stream(spark, args.source_dir, args.format or "text", args.pattern,
                                  args.max_files_per_trigger)
    if args.job == "stream-reports":
        return [streaming.start_level_counts(lines, args.output, args.checkpoint, trigger)]
    running = [streaming.start_closest_relative(lines, args.output, args.checkpoint, trigger)]
    if args.malformed_out:
        running.append(streaming.start_quarantine(lines, args.malformed_out, f"{args.checkpoint.rstrip('/')}-malformed", trigger))
    return running


if __name__ == "__main__":
    sys.exit(main())
