"""Command-line entry points for the fleet jobs (run with ``spark-submit`` or ``python -m``).

    python -m fleetscope.cli enrich --readings-topic sensor-readings --enriched-topic enriched-readings \\
        --servers broker:9092 --dims-folder s3a://bucket/dims --checkpoint s3a://bucket/checkpoints/enrich
    python -m fleetscope.cli detect-alerts --enriched-topic enriched-readings --alert-topic driving-alerts \\
        --servers broker:9092 --checkpoint s3a://bucket/checkpoints/alerts
    python -m fleetscope.cli generate-fleet --lookups-folder s3a://bucket/dims --output s3a://bucket/dims/cars \\
        --n 20 --seed 7
    python -m fleetscope.cli generate-readings --cars s3a://bucket/dims/cars --topic sensor-readings \\
        --servers broker:9092 --ticks 120 --seed 7
    python -m fleetscope.cli monitor --alert-topic driving-alerts --servers broker:9092 \\
        --checkpoint s3a://bucket/checkpoints/monitor --window "1 hour"
    python -m fleetscope.cli watch-alerts --readings-topic sensor-readings --servers broker:9092 \\
        --dims-folder s3a://bucket/dims --output s3a://bucket/feed --checkpoint s3a://bucket/checkpoints/feed \\
        --starting 2026-03-10T06:00:00
    python -m fleetscope.cli watch-missed-alerts --readings-topic sensor-readings --alert-topic driving-alerts \\
        --servers broker:9092 --dims-folder s3a://bucket/dims --output s3a://bucket/missed --bound "10 minutes"
    python -m fleetscope.cli watch-silence --readings-topic sensor-readings --servers broker:9092 \\
        --output s3a://bucket/silence --silence "24 hours"
    python -m fleetscope.cli validate --data-folder s3a://bucket/landed --table s3a://bucket/history/checked
    python -m fleetscope.cli history --data-folder s3a://bucket/landed --table s3a://bucket/history/enriched
    python -m fleetscope.cli backfill-alerts --data-folder s3a://bucket/landed --table s3a://bucket/history/alerts \\
        --from "2026-03-10 00:00:00" --to "2026-03-11 00:00:00" --staging s3a://bucket/staging/backfill-0310

``--data-folder`` is a folder of Parquet tables: the landed readings topic
(``sensor_messages``) and the ``cars``, ``car_models`` and ``car_colors``
tables.

Without ``--servers`` a topic argument is a folder of JSON lines (or, for
the readings topic, a folder of landed Kafka records). Dimension folders
hold CSV files with a header row. Streaming jobs run until stopped, or with
``--available-now`` until the retained input is processed. Errors stop the
job with a failure status.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions import codec, rules
from fleetscope.operators import alerts as A
from fleetscope.operators import enrich as E
from fleetscope.plans.generation import DEFAULT_START, generate_fleet, publish_readings
from fleetscope.plans.history import backfill_alerts, with_event_date, write_dated
from fleetscope.plans.quality import read_valid, write_checked
from fleetscope.plans.readings import enriched
from fleetscope.session import build_session
from fleetscope.sources import tables
from fleetscope.sources.topics import Start, Topic, read_batch, run_to_end
from fleetscope.streaming import jobs
from fleetscope.streaming.missed import close_run, missed_alert_job
from fleetscope.streaming.silence import silence_job


def _topic(name: str, servers: str | None, records: bool = False) -> Topic:
    if servers:
        return Topic.kafka(servers, name)
    return Topic.records(name) if records else Topic.lines(name)


def _dims_from_csv(spark, folder: str) -> tables.Dimensions:
    return tables.Dimensions(
        cars=tables.read_csv(spark, f"{folder}/cars", schemas.CARS),
        models=tables.read_csv(spark, f"{folder}/car_models", schemas.CAR_MODELS),
        colors=tables.read_csv(spark, f"{folder}/car_colors", schemas.CAR_COLORS),
    )


def _run(writer, args) -> None:
    if args.available_now:
        run_to_end(writer)
        return
    if args.trigger:
        writer = writer.trigger(processingTime=args.trigger)
    writer.start().awaitTermination()


def _start_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--starting",
        type=_start,
        default="earliest",
        help='earliest, latest, a UTC time such as 2026-03-10T06:00:00, or JSON {"partition": offset}; '
        "counts when a job first starts. Folders of JSON lines know earliest and latest only",
    )


def _start(text: str) -> Start:
    if text in ("earliest", "latest"):
        return text
    if text.startswith("{"):
        return {int(p): int(o) for p, o in json.loads(text).items()}
    time = dt.datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def _stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--available-now", action="store_true", help="process what is there now, then stop")
    command.add_argument("--trigger", help="micro-batch interval, e.g. '10 seconds' (default: as fast as possible)")
    command.add_argument("--max-files-per-trigger", type=int, help="rate limit for folder topics")
    command.add_argument("--max-offsets-per-trigger", type=int, help="rate limit for Kafka topics")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetscope")
    sub = parser.add_subparsers(dest="command", required=True)

    enrich = sub.add_parser("enrich", help="readings topic to enriched topic")
    enrich.add_argument("--readings-topic", required=True)
    enrich.add_argument("--enriched-topic", required=True)
    enrich.add_argument("--servers")
    enrich.add_argument("--dims-folder", required=True)
    enrich.add_argument("--checkpoint", required=True)
    enrich.add_argument("--lines", action="store_true", help="the readings topic is a folder of JSON lines")
    _start_option(enrich)
    enrich.add_argument(
        "--hot-keys", help="Parquet table (car_id, n) of cars sending a large share of messages, to spread over tasks"
    )
    _stream_options(enrich)

    alerts = sub.add_parser("detect-alerts", help="enriched topic to alert topic")
    alerts.add_argument("--enriched-topic", required=True)
    alerts.add_argument("--alert-topic", required=True)
    alerts.add_argument("--servers")
    alerts.add_argument("--checkpoint", required=True)
    _start_option(alerts)
    alerts.add_argument("--speed-limit", type=int, default=rules.SPEED_LIMIT)
    alerts.add_argument("--rpm-limit", type=int, default=rules.RPM_LIMIT)
    _stream_options(alerts)

    fleet = sub.add_parser("generate-fleet", help="draw a seeded fleet and save the cars snapshot")
    fleet.add_argument("--lookups-folder", required=True)
    fleet.add_argument("--output", required=True)
    fleet.add_argument("--n", type=int, default=20)
    fleet.add_argument("--seed", type=int, default=7)

    readings = sub.add_parser("generate-readings", help="publish one reading per car per tick")
    readings.add_argument("--cars", required=True)
    readings.add_argument("--topic", required=True)
    readings.add_argument("--servers")
    readings.add_argument("--ticks", type=int, default=120)
    readings.add_argument("--seed", type=int, default=7)
    readings.add_argument("--start", default=DEFAULT_START)

    monitor = sub.add_parser("monitor", help="print windowed alert metrics from the alert topic")
    monitor.add_argument("--alert-topic", required=True)
    monitor.add_argument("--servers")
    monitor.add_argument("--checkpoint", required=True)
    monitor.add_argument("--window", default="1 hour")
    monitor.add_argument("--by", default="brand_name", help="comma-separated grouping columns")
    _stream_options(monitor)

    feed = sub.add_parser("watch-alerts", help="print every alert of the readings topic with the rules it breaks")
    feed.add_argument("--dims-folder", required=True)
    feed.add_argument("--checkpoint", required=True)
    missed = sub.add_parser("watch-missed-alerts", help="report rule-breaking readings whose alert does not come")
    missed.add_argument("--alert-topic", required=True, help="the alert topic, as landed records without --servers")
    missed.add_argument("--dims-folder", required=True)
    missed.add_argument("--bound", default="10 minutes", help="how long an alert may take")
    silence = sub.add_parser("watch-silence", help="report cars that stop sending, and when they return")
    silence.add_argument("--silence", default="24 hours")
    for command in (feed, missed, silence):
        command.add_argument("--readings-topic", required=True)
        command.add_argument("--servers")
        command.add_argument("--output", required=True, help="folder for what the job reports")
        _stream_options(command)
    for command in (feed, silence):
        _start_option(command)

    show = sub.add_parser("show-topic", help="print every message of a topic as text")
    show.add_argument("--topic", required=True)
    show.add_argument("--servers")
    show.add_argument("--records", action="store_true", help="the topic is a folder of landed Kafka records")

    validate = sub.add_parser("validate", help="split the landed topic into quarantine and valid readings")
    validate.add_argument("--data-folder", required=True)
    validate.add_argument("--table", required=True, help="table of checked messages, by date of arrival")

    history_cmd = sub.add_parser("history", help="write enriched readings partitioned by event date")
    history_cmd.add_argument("--data-folder", required=True)
    history_cmd.add_argument("--table", required=True)
    history_cmd.add_argument("--checked", help="take the valid readings of this table, written by validate")

    backfill = sub.add_parser("backfill-alerts", help="replace one event-time range of the alerts table")
    backfill.add_argument("--data-folder", required=True)
    backfill.add_argument("--table", required=True)
    backfill.add_argument("--from", dest="start", required=True)
    backfill.add_argument("--to", dest="end", required=True)
    backfill.add_argument("--staging", required=True, help="a new folder for the rewritten dates")

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"fleetscope-{args.command}")

    if args.command == "enrich":
        writer = jobs.enrichment_job(
            spark,
            _topic(args.readings_topic, args.servers, records=not args.lines),
            _topic(args.enriched_topic, args.servers),
            _dims_from_csv(spark, args.dims_folder),
            args.checkpoint,
            args.starting,
            args.max_files_per_trigger,
            args.max_offsets_per_trigger,
            spark.read.parquet(args.hot_keys).select("car_id", "n") if args.hot_keys else None,
        )
        _run(writer, args)
    elif args.command == "detect-alerts":
        writer = jobs.alert_job(
            spark,
            _topic(args.enriched_topic, args.servers),
            _topic(args.alert_topic, args.servers),
            args.checkpoint,
            args.speed_limit,
            args.rpm_limit,
            args.max_files_per_trigger,
            args.max_offsets_per_trigger,
            args.starting,
        )
        _run(writer, args)
    elif args.command == "generate-fleet":
        models = tables.read_csv(spark, f"{args.lookups_folder}/car_models", schemas.CAR_MODELS)
        colors = tables.read_csv(spark, f"{args.lookups_folder}/car_colors", schemas.CAR_COLORS)
        generate_fleet(spark, models, colors, args.n, args.seed, args.output)
    elif args.command == "monitor":
        writer = jobs.monitoring_job(
            spark, _topic(args.alert_topic, args.servers), args.checkpoint, args.window, args.by.split(",")
        )
        _run(writer, args)
    elif args.command == "watch-alerts":
        source = _topic(args.readings_topic, args.servers, records=True)
        dims = _dims_from_csv(spark, args.dims_folder)
        limits = (args.max_files_per_trigger, args.max_offsets_per_trigger)
        _run(jobs.alert_feed_job(spark, source, dims, args.output, args.checkpoint, args.starting, *limits), args)
    elif args.command == "watch-missed-alerts":
        topics = [_topic(t, args.servers, records=True) for t in (args.readings_topic, args.alert_topic)]
        dims = _dims_from_csv(spark, args.dims_folder)
        limits = (args.max_files_per_trigger, args.max_offsets_per_trigger)
        _run(missed_alert_job(spark, *topics, dims, args.output, args.bound, *limits), args)
        close_run(spark, args.output, args.bound)
    elif args.command == "watch-silence":
        source = _topic(args.readings_topic, args.servers, records=True)
        limits = (args.max_files_per_trigger, args.max_offsets_per_trigger)
        _run(silence_job(spark, source, args.output, args.silence, args.starting, *limits), args)
    elif args.command == "show-topic":
        messages = read_batch(spark, _topic(args.topic, args.servers, args.records))
        for message in messages.select(codec.as_text(F.col("value"))).toLocalIterator():
            print(message[0])
    elif args.command == "validate":
        write_checked(spark, args.data_folder, args.table)
    elif args.command == "history":
        if args.checked:
            readings = read_valid(spark, args.checked).select(*schemas.READING_COLUMNS)
            rows = E.enrich(readings, tables.read_dimensions(spark, args.data_folder))
        else:
            rows = enriched(spark, args.data_folder)
        write_dated(with_event_date(rows), args.table)
    elif args.command == "backfill-alerts":
        alerts = A.alerts(enriched(spark, args.data_folder))
        backfill_alerts(spark, alerts, args.table, args.start, args.end, args.staging)
    elif args.command == "generate-readings":
        cars = tables.read_csv(spark, args.cars, schemas.CARS)
        publish_readings(spark, cars, _topic(args.topic, args.servers), args.ticks, args.start, args.seed)
    return 0


if __name__ == "__main__":
    sys.exit(main())
