"""Command line.

    python -m tierline run <job> <folder> [--show N] [--out PATH]
        run one named job over a folder of Parquet tables; without --out the
        first N rows are printed, with --out the whole result is written as
        Parquet (no rows pass through the driver)

    python -m tierline load <landing_dir> <lakehouse_dir>
        one incremental load run from a landing directory into the lakehouse;
        prints rows added per table and the landed objects it rejected

    python -m tierline stream <landing_dir> <lakehouse_dir> <checkpoint_dir> [--every SECONDS]
        keep loading landed files as they arrive (or, without --every, load
        what is there and stop)
"""

from __future__ import annotations

import argparse

from tierline.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="tierline")
    parser.add_argument("--master")
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser("run")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out")

    load = commands.add_parser("load")
    load.add_argument("landing")
    load.add_argument("lakehouse")

    stream = commands.add_parser("stream")
    stream.add_argument("landing")
    stream.add_argument("lakehouse")
    stream.add_argument("checkpoint")
    stream.add_argument("--every", type=int)

    args = parser.parse_args()
    spark = build_session(args.master)
    try:
        if args.command == "run":
            from tierline.catalog import JOBS

            if args.job not in JOBS:
                parser.error(f"unknown job {args.job}; one of: {', '.join(sorted(JOBS))}")
            result = JOBS[args.job][0](spark, args.folder)
            if args.out:
                result.write.mode("overwrite").parquet(args.out)
            else:
                result.show(args.show, truncate=False)
        elif args.command == "load":
            from tierline.layers import Layers
            from tierline.plans.loads import load_run
            from tierline.sources.landing import DirectoryLanding

            report = load_run(Layers(spark, args.lakehouse), DirectoryLanding(spark, args.landing))
            report.summary.show(truncate=False)
            report.rejected.show(truncate=False)
        else:
            from tierline.layers import Layers
            from tierline.streaming.jobs import stream_refine

            query = stream_refine(
                spark,
                args.landing,
                Layers(spark, args.lakehouse),
                args.checkpoint,
                available_now=args.every is None,
                trigger_seconds=args.every or 60,
            )
            query.awaitTermination()
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
