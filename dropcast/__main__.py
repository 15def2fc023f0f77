"""Command-line entry point for the writing jobs, for ``spark-submit`` or ``python -m dropcast``.

Examples::

    python -m dropcast prepare  --input /data/enrollments.parquet --out /data/jobs/prepare/run-1
    python -m dropcast model    --input /data/enrollments.parquet --out /data/jobs/model/run-1
    python -m dropcast score    --prepared /data/jobs/model/run-1/prepared --model /data/jobs/model/run-1/model \\
                                --out /data/jobs/score/run-1
    python -m dropcast rates    --input /data/activity_log.parquet --out /data/jobs/rates/run-1
    python -m dropcast rate-stream --landing /data/landing --out /data/rates/out --checkpoint /data/rates/ckpt \\
                                --window "1 minute" --watermark "10 minutes"
    python -m dropcast ingest   --landing /data/landing --out /data/log --checkpoint /data/log_ckpt
    python -m dropcast live-scores --landing /data/landing --enrollments /data/enrollments.parquet \\
                                --model /data/jobs/model/run-1/model --out /data/live_scores --checkpoint /data/live_ckpt
    python -m dropcast trees    --input /data/enrollments.parquet --out /data/jobs/trees/run-1
    python -m dropcast tune     --input /data/enrollments.csv --out /data/jobs/tune/run-1
    python -m dropcast backtest --input /data/enrollments.csv --courses /data/courses.parquet --out /data/jobs/backtest/run-1
    python -m dropcast drift    --input /data/enrollments.csv --courses /data/courses.parquet --out /data/jobs/drift

``--input`` takes the enrollment export as Parquet, or as CSV if the path ends in ``.csv``.

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are given the usual way (``spark-submit --conf ...``).  Each command
prints one JSON line describing what it wrote.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dropcast", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("prepare", help="clean the export, derive features and class weights, write the prepared table")
    p.add_argument("--input", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("model", help="prepare, split, fit, score the test rows, write metrics and report tables")
    p.add_argument("--input", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("score", help="apply a saved model to a prepared table")
    p.add_argument("--prepared", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("rates", help="events per one-second window and the rate summary")
    p.add_argument("--input", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("rate-stream", help="process newly landed activity files into closed-window counts")
    p.add_argument("--landing", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--window", default="1 minute")
    p.add_argument("--watermark", default="10 minutes")
    p = sub.add_parser("ingest", help="add newly landed activity files to the stored log, each event once")
    p.add_argument("--landing", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--checkpoint", required=True)
    p = sub.add_parser("live-scores", help="score the enrollments with newly landed events again")
    for option in ("--landing", "--enrollments", "--model", "--out", "--checkpoint"):
        p.add_argument(option, required=True)
    p = sub.add_parser("trees", help="fit a random forest and boosted trees beside the logistic model, compare all three")
    p.add_argument("--input", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("tune", help="choose the regularization strength by cross-validation, save the best model")
    p.add_argument("--input", required=True)
    p.add_argument("--out", required=True)
    for name, text in (("backtest", "train on earlier terms, test on the next"), ("drift", "how far features moved between terms")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--input", required=True)
        p.add_argument("--courses", required=True)
        p.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"dropcast-{args.command}").getOrCreate()
    if args.command == "prepare":
        from dropcast.plans.prepare import prepare_job

        result = prepare_job(spark, args.input, args.out)
    elif args.command == "model":
        from dropcast.plans.completion_model import completion_model_job

        metrics = completion_model_job(spark, args.input, args.out)
        result = {"out": args.out, "metrics": {r["metric"]: r["value"] for r in metrics.collect()}}
    elif args.command == "score":
        from dropcast.plans.completion_model import score_new_enrollments_job

        scored = score_new_enrollments_job(spark, args.prepared, args.model, args.out)
        result = {"out": args.out, "rows": scored.count()}
    elif args.command == "rates":
        from dropcast.plans.activity_rates import activity_rate_job

        rates = activity_rate_job(spark, args.input, args.out)
        result = {"out": args.out, "windows": rates.count()}
    elif args.command == "ingest":
        from dropcast.streaming.ingest import run_activity_ingest

        query = run_activity_ingest(spark, args.landing, args.out, args.checkpoint)
        result = {"out": args.out, "batches": len(query.recentProgress)}
    elif args.command == "live-scores":
        from dropcast.plans.live_scores import run_live_scores

        query = run_live_scores(spark, args.landing, args.enrollments, args.model, args.out, args.checkpoint)
        result = {"out": args.out, "batches": len(query.recentProgress)}
    elif args.command == "trees":
        from dropcast.plans.tree_models import tree_model_job

        result = {"out": args.out, "rows": tree_model_job(spark, args.input, args.out).count()}
    elif args.command == "tune":
        from dropcast.plans.tuning import tune_regularization_job

        results = tune_regularization_job(spark, args.input, args.out)
        result = {"out": args.out, "best": results.where("is_best").first().asDict()}
    elif args.command in ("backtest", "drift"):
        from dropcast.plans.terms import feature_drift_job, term_backtest_job

        job = term_backtest_job if args.command == "backtest" else feature_drift_job
        result = {"out": args.out, "rows": job(spark, args.input, args.courses, args.out).count()}
    else:
        from dropcast.streaming.rates import run_rate_stream

        query = run_rate_stream(spark, args.landing, args.out, args.checkpoint, "event_time", args.window, args.watermark)
        result = {"out": args.out, "batches": len(query.recentProgress)}
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
