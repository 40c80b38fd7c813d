"""Command line: run a named query or streaming job over a folder of tables.

    python -m keyflow list
    python -m keyflow query station_report_lines --tables /data/topics --output /data/out/report
    python -m keyflow job click_counter --tables /data/topics --out /shared/click-counter [--continuous]

``query`` writes the query's result as Parquet (replacing ``--output``).
``job`` runs a streaming job into ``--out``: by default it processes what is
available and stops; with ``--continuous`` it keeps running on its trigger.
Run a second time with the same ``--out`` to resume.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from keyflow.plans import clicks, text, topics, weather
from keyflow.session import build_session
from keyflow.streaming import bulletins, jobs, stage_history

JOBS = {
    "text_cleaner": jobs.start_text_cleaner,
    "weather_analyzer": jobs.start_weather_analyzer,
    "click_counter": jobs.start_click_counter,
    "click_ingest": jobs.start_click_ingest,
    "topic_landing": jobs.start_topic_landing,
    "payload_means": jobs.start_payload_means,
    "click_sessions": jobs.start_click_sessions,
    "moving_means": jobs.start_moving_means,
    "daily_readings": bulletins.start_daily_readings,
    "stage_history": stage_history.start_stage_history,
}


def batch_queries() -> dict:
    """Every named batch query: public functions of (spark, tables_dir) in the plans."""
    found = {}
    for module in (text, topics, weather, clicks):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyflow", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; default: the session's")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list queries and jobs")
    q = sub.add_parser("query", help="run a batch query and write its result")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--output", required=True)
    j = sub.add_parser("job", help="run a streaming job")
    j.add_argument("name", choices=sorted(JOBS))
    j.add_argument("--tables", required=True)
    j.add_argument("--out", required=True)
    j.add_argument("--continuous", action="store_true")
    j.add_argument("--trigger", default=None, help="processing-time trigger, e.g. '30 seconds'")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("queries:", " ".join(sorted(batch_queries())))
        print("jobs:", " ".join(sorted(JOBS)))
        return 0

    spark = build_session(args.master) if args.master else build_session()
    if args.command == "query":
        queries = batch_queries()
        if args.name not in queries:
            parser.error(f"unknown query {args.name!r}; see 'list'")
        queries[args.name](spark, args.tables).write.mode("overwrite").parquet(args.output)
        return 0

    start = JOBS[args.name]
    kwargs = {"available_now": not args.continuous}
    if args.trigger:
        kwargs["processing_time"] = args.trigger
    jobs.await_all(start(spark, args.tables, args.out, **kwargs))
    return 0


if __name__ == "__main__":
    sys.exit(main())
