"""Command line: ``python -m spendlens <job> --data <table folder> ...``.

Jobs:

* ``refresh``  – all daily report tables for an as-of date under ``--out``;
* ``fact``     – build and store the spend fact (optionally only some months);
* ``incremental`` – apply newly synced spend rows to a stored fact under ``--out``;
* ``ingest``   – load a delivery export (``--data`` is the export) into the clean
  daily table ``--out`` (``--replace-days``: it is all there is of its days);
* ``spend-stream`` / ``status-stream`` – run the streams over ``--data`` once
  (``--continuous`` keeps them running), state and output under ``--out``.
"""

from __future__ import annotations

import argparse

from spendlens.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spendlens")
    parser.add_argument("job", choices=["refresh", "fact", "incremental", "ingest",
                                        "spend-stream", "status-stream"])
    parser.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output (and state) folder")
    parser.add_argument("--as-of", default=None, help="report day, yyyy-mm-dd")
    parser.add_argument("--months", default=None, help="fact: comma-separated yyyy-MM to rebuild")
    parser.add_argument("--continuous", action="store_true", help="streams: keep running")
    parser.add_argument("--fact-root", default=None,
                        help="refresh: spend fact table kept across days")
    parser.add_argument("--changed-since", default=None,
                        help="refresh: day of the last run; only months with newer rows are rebuilt")
    parser.add_argument("--delivery-table", default=None,
                        help="refresh: clean delivery table kept by 'ingest' loads")
    parser.add_argument("--replace-days", action="store_true",
                        help="ingest: drop stored rows of the export's days that it lacks")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints, if the cluster names none")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.job in ("refresh", "fact") and not args.as_of:
        parser.error(f"{args.job} needs --as-of, the report day")
    spark = get_session(args.master, checkpoint_dir=args.checkpoint_dir)

    if args.job == "refresh":
        from spendlens.plans.refresh import refresh
        refresh(spark, args.data, args.out, args.as_of, fact_root=args.fact_root,
                changed_since=args.changed_since,
                delivery_table=args.delivery_table).show(100, truncate=False)
    elif args.job == "ingest":
        from spendlens.plans.metrics import ingest_delivery
        print(ingest_delivery(spark, args.data, args.out, args.replace_days).count())
    elif args.job == "fact":
        from spendlens.plans.spend import store_spend_fact
        months = args.months.split(",") if args.months else None
        print(store_spend_fact(spark, args.data, args.out, args.as_of, months).count())
    elif args.job == "incremental":
        from spendlens.streaming.incremental import run_from_folder
        print(run_from_folder(spark, args.data, args.out))
    else:
        from spendlens.streaming import spend_stream, status_stream
        start = (spend_stream.start_spend_stream if args.job == "spend-stream"
                 else status_stream.start_status_stream)
        query = start(spark, args.data, f"{args.out}/output", f"{args.out}/checkpoint",
                      available_now=not args.continuous)
        query.awaitTermination()


if __name__ == "__main__":
    main()
