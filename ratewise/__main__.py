"""Command-line runs of the three end-to-end jobs and the export ingest.

    python -m ratewise similar-items RATING_LOG OUTPUT [--editor-pairs PATH] [--family classic|seeded]
    python -m ratewise user-based-cf RATING_LOG REQUESTS OUTPUT [--weights PATH]
    python -m ratewise model-based-cf RATING_LOG REQUESTS OUTPUT [--model PATH]
    python -m ratewise ingest-exports RATING_FILES STATE_DIR

Paths are Parquet tables (the rating log, the prediction requests, the export
lines) and output folders; the metrics are printed as JSON lines. With --csv, the
ratings and requests of the first three are CSV files or folders of them.
"""

from __future__ import annotations

import argparse
import json

from ratewise.session import build_session


def _print_rows(name: str, df) -> None:
    for row in df.collect():
        print(json.dumps({"report": name, **{k: v for k, v in row.asDict().items()}}, default=str))


def main(argv: list[str] | None = None, stop: bool = True) -> None:
    parser = argparse.ArgumentParser(prog="ratewise")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("similar-items")
    p.add_argument("ratings")
    p.add_argument("output")
    p.add_argument("--csv", action="store_true")
    p.add_argument("--editor-pairs")
    p.add_argument("--family", choices=["classic", "seeded"], default="classic")
    for name in ("user-based-cf", "model-based-cf"):
        p = sub.add_parser(name)
        p.add_argument("ratings")
        p.add_argument("requests")
        p.add_argument("output")
        p.add_argument("--csv", action="store_true")
        p.add_argument("--model" if name == "model-based-cf" else "--weights")
    p = sub.add_parser("ingest-exports")
    p.add_argument("rating_files")
    p.add_argument("state")
    args = parser.parse_args(argv)

    spark = build_session(f"ratewise {args.command}")
    if args.command == "similar-items":
        from ratewise.functions.hashing import CLASSIC, SEEDED
        from ratewise.plans import similarity

        if args.editor_pairs:
            _print_rows("similar_items_eval", similarity.similar_items_eval_job(spark, args.ratings, args.editor_pairs, args.output, csv=args.csv))
        else:
            family = SEEDED if args.family == "seeded" else CLASSIC
            print(json.dumps({"report": "similar_items", "pairs": similarity.similar_items_job(spark, args.ratings, args.output, family, csv=args.csv).count()}))
    elif args.command == "user-based-cf":
        from ratewise.plans import neighborhood

        res = neighborhood.user_based_cf_job(spark, args.ratings, args.requests, args.output, args.weights, csv=args.csv)
        _print_rows("evaluation", res["evaluation"])
        _print_rows("error_histogram", res["error_histogram"].orderBy("bucket"))
    elif args.command == "model-based-cf":
        from ratewise.plans import factorization

        res = factorization.model_based_cf_job(spark, args.ratings, args.requests, args.output, args.model, csv=args.csv)
        _print_rows("evaluation", res["evaluation"])
        _print_rows("error_histogram", res["error_histogram"].orderBy("bucket"))
    elif args.command == "ingest-exports":
        from ratewise.plans.legacy import RatingFileIngest

        ingest = RatingFileIngest(spark, args.state)
        batches = ingest.run(spark.read.parquet(args.rating_files))
        print(json.dumps({"report": "ingest", "batches": batches, "rows": ingest.ratings().count(), "rejects": ingest.rejects().count()}))
    if stop:
        spark.stop()


if __name__ == "__main__":
    main()
