"""The streaming jobs as one program for ``spark-submit``.

    spark-submit --py-files sentiflow.zip sentiflow/streaming/app.py score \\
        --source s3a://feed/lines --output s3a://feed/scores --checkpoint s3a://feed/scores-progress \\
        --models s3a://models --every "1 second"

Without ``--every`` a job handles what has arrived and ends.  A job started
again on its checkpoint goes on where it stopped.
"""

from __future__ import annotations

import argparse

from sentiflow.session import build_session
from sentiflow.sources import tables
from sentiflow.streaming import jobs

JOBS = {
    "ingest": jobs.ingest_feed,
    "clean": jobs.clean_records,
    "number": jobs.numbered_lines,
    "train-evaluate": jobs.train_and_evaluate,
    "score": jobs.score_saved_models,
    "learn": jobs.incremental_training,
    "metrics": jobs.batch_metrics_upsert,
    "trend": jobs.sentiment_trend,
}
NEED_MODELS = ("score", "learn", "trend")


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a streaming job.")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--source", required=True, help="folder that new Parquet files arrive in")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True, help="folder for the job's progress, one per job")
    parser.add_argument("--models", help="folder with the tables saved_models and model_terms")
    parser.add_argument("--every", help='time between micro-batches, such as "1 second"')
    parser.add_argument("--files", type=int, help="most files in a micro-batch")
    args = parser.parse_args(arguments)
    if args.job in NEED_MODELS and not args.models:
        parser.error(f"{args.job} needs --models")
    spark = build_session(f"sentiflow-{args.job}")
    models = (tables.saved_models(spark, args.models), tables.model_terms(spark, args.models)) if args.job in NEED_MODELS else ()
    jobs.run_until_done(JOBS[args.job](spark, args.source, args.output, args.checkpoint, *models,
                                       trigger={"processingTime": args.every} if args.every else None,
                                       max_files_per_trigger=args.files))


if __name__ == "__main__":
    main()
