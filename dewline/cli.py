"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dewline import defaults
from dewline.functions.rule import validate_threshold
from dewline.functions.times import DAY, as_utc, utc_now
from dewline.jobs import cleanup, collector, cycle, dashboard, loading, upkeep, watering
from dewline.operators.activity import cleanup_times
from dewline.operators.ingest import IngestConfig, to_measurements, validate_readings
from dewline.plans.catalog import QUERIES, STORED_TABLES
from dewline.runtime import build_session
from dewline.sources import landing
from dewline.sources.store import Store
from dewline.sources.tables import (
    CLEANUP_RUNS,
    MANUAL_REQUESTS,
    MEASUREMENT_DUMPS,
    MEASUREMENTS,
    MESSAGES,
    SENSORS,
    Table,
)
from dewline.streaming import commands, feed, panels

_log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand named in ``argv``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dewline").setLevel(logging.INFO)
    args.run(args)


def _open_store(args: Namespace) -> Store:
    return Store(build_session(), args.store)


def _read_table(table: Table, path: str | None) -> DataFrame:
    return table.read(build_session(), *([path] if path else []))


def _build_intake(args: Namespace) -> IngestConfig:
    return IngestConfig(args.subscription, args.as_of)


def _read_messages(args: Namespace) -> DataFrame:
    if args.format == "jsonl":
        return collector.read_landed_messages(
            _open_store(args), args.messages, args.subscription
        )
    return _read_table(MESSAGES, args.messages)


def _read_manual_requests(args: Namespace) -> DataFrame | None:
    return _read_table(MANUAL_REQUESTS, args.requests) if args.requests else None


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _create(args: Namespace) -> None:
    """Create the registry and measurement log if missing, optionally over existing Parquet data."""
    loading.create_tables(_open_store(args), args.sensors, args.measurements)


def _load(args: Namespace) -> None:
    """Validate sensors and measurements and load them into the store."""
    tables = _read_table(SENSORS, args.sensors), _read_table(
        MEASUREMENTS, args.measurements
    )
    loading.load_tables(_open_store(args), *tables)


def _import_dumps(args: Namespace) -> None:
    """Import legacy readings with string timestamps into the measurement log."""
    loading.import_dumps(_open_store(args), _read_table(MEASUREMENT_DUMPS, args.dumps))


def _collect(args: Namespace) -> None:
    """Ingest raw messages into the registry, measurement log, rejects table and audit log."""
    collector.collect_messages(
        _open_store(args), _read_messages(args), _build_intake(args)
    )


def _cleanup(args: Namespace) -> None:
    """Delete sensors that are inactive or have no measurements from the registry."""
    n_deleted = cleanup.cleanup_registry(
        _open_store(args), args.as_of or utc_now(), args.period
    )
    _log.info("deleted %d sensors", n_deleted)


def _refresh(args: Namespace) -> None:
    """Publish the data for every dashboard panel and queue one pass of commands."""
    view = dashboard.DashboardView(args.types, args.sensor_ids, args.threshold)
    dashboard.refresh_dashboard(
        _open_store(args), view, args.pass_id, _read_manual_requests(args)
    )


def _water(args: Namespace) -> None:
    """Queue one pass of automatic and manual commands in the outbox."""
    requests = _read_manual_requests(args)
    watering.control_irrigation(
        _open_store(args), requests, args.threshold, args.types, args.pass_id
    )


def _cycle(args: Namespace) -> None:
    """Run the collect, cleanup and refresh jobs in sequence."""
    view = dashboard.DashboardView(args.types, args.sensor_ids, args.threshold)
    as_of = args.as_of or utc_now()
    cycle.run_full_cycle(
        _open_store(args),
        _read_messages(args),
        as_of,
        args.subscription,
        args.period,
        view,
    )


def _replay(args: Namespace) -> None:
    """Update a restored store by replaying the messages and cleanups since its backup."""
    cleanups = cleanup_times(_read_table(CLEANUP_RUNS, args.cleanup_runs))
    cleanup.replay_with_cleanups(
        _open_store(args),
        _read_messages(args),
        cleanups,
        _build_intake(args),
        args.period,
    )


def _compact(args: Namespace) -> None:
    """Compact a table into larger files; the measurement log is sorted and partitioned by day."""
    if args.table == MEASUREMENTS.name:
        upkeep.compact_measurement_log(_open_store(args), args.since)
    else:
        upkeep.compact_table(_open_store(args), STORED_TABLES[args.table])


def _list_unreferenced_folders(args: Namespace) -> None:
    """List a table's folders that recent commits no longer reference. Nothing is deleted."""
    table = STORED_TABLES[args.table]
    for folder in upkeep.find_unreferenced_folders(
        _open_store(args), table, args.keep, args.since_version
    ):
        print(folder)


def _rollup(args: Namespace) -> None:
    """Merge new measurements into the hourly per-sensor rollup."""
    upkeep.roll_up_log(_open_store(args))


def _show(args: Namespace) -> None:
    """Print the first rows of a stored table, or export the whole table."""
    _write_or_show(_open_store(args).read(STORED_TABLES[args.table]), args)


def _run_query(args: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    query = QUERIES[args.query]
    now = as_utc(args.as_of or utc_now())
    threshold = defaults.THRESHOLD if args.threshold is None else args.threshold
    param_values = {
        "as_of": now,
        "test_from": now - DAY,
        "threshold": args.threshold,
        "types": args.types,
        "ids": args.sensor_ids,
        "sensor_id": args.sensor_id,
        "view": dashboard.DashboardView(args.types, args.sensor_ids, threshold),
    }
    accepted_params = inspect.signature(query).parameters.keys() & param_values.keys()
    for option, parameters in _QUERY_OPTIONS.items():
        if (
            getattr(args, option.replace("-", "_")) is not None
            and not accepted_params & parameters
        ):
            raise SystemExit(f"the query {args.query} takes no --{option}")
    kwargs = {
        name: param_values[name]
        for name in accepted_params
        if param_values[name] is not None
    }
    _write_or_show(query(build_session(), args.tables, **kwargs), args)


# Maps each CLI option to the query parameters that can receive it.
_QUERY_OPTIONS = {
    "as-of": {"as_of", "test_from"},
    "threshold": {"threshold", "view"},
    "types": {"types", "view"},
    "sensor-ids": {"ids", "view"},
    "sensor-id": {"sensor_id"},
}


def _list_queries(_: Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {_get_docstring_summary(query)}")


def _run_stream(args: Namespace) -> None:
    """Run a streaming job on incoming files, resuming from its checkpoint."""
    start_query, input_names = _STREAMING_JOBS[args.job]
    inputs = {name: _STREAMING_INPUTS[name](args) for name in input_names}
    start_query(
        store=_open_store(args), every=None if args.once else args.every, **inputs
    ).awaitTermination()


def _folder(args: Namespace, option: str) -> str:
    if (folder := getattr(args, option)) is None:
        raise SystemExit(f"the job {args.job} needs --{option}")
    return folder


def _read_line_stream(args: Namespace) -> DataFrame:
    return landing.read_lines(
        build_session(), _folder(args, "messages"), streaming=True
    )


def _read_message_stream(args: Namespace) -> DataFrame:
    if args.format == "jsonl":
        return landing.get_valid_messages(_read_line_stream(args))
    return MESSAGES.stream(build_session(), _folder(args, "messages"))


def _read_measurement_stream(args: Namespace) -> DataFrame:
    if args.measurements:
        return MEASUREMENTS.stream(build_session(), args.measurements)
    return to_measurements(
        validate_readings(_read_message_stream(args), _build_intake(args))
    )


_STREAMING_INPUTS: dict[str, Callable[[Namespace], Any]] = {
    "lines": _read_line_stream,
    "messages": _read_message_stream,
    "measurements": _read_measurement_stream,
    "requests": lambda args: MANUAL_REQUESTS.stream(
        build_session(), _folder(args, "requests")
    ),
    "intake": _build_intake,
    "threshold": lambda args: args.threshold,
    "period": lambda args: args.period,
    "from_log": lambda args: args.from_log,
}
_LOG_INPUTS = ["measurements", "from_log"]

# Maps each streaming job to its start function and required inputs.
_STREAMING_JOBS: dict[str, tuple[Callable[..., StreamingQuery], list[str]]] = {
    "collect": (feed.stream_collect_messages, ["messages", "intake"]),
    "damaged-lines": (feed.stream_damaged_lines, ["lines"]),
    "ingest-health": (feed.stream_ingest_health, ["messages", "intake"]),
    "repeated-messages": (feed.stream_repeated_messages, ["messages"]),
    "live-loop": (
        commands.stream_messages_to_commands,
        ["messages", "intake", "threshold"],
    ),
    "commands": (commands.stream_commands, [*_LOG_INPUTS, "threshold"]),
    "timed-resend": (
        commands.stream_timed_resend,
        [*_LOG_INPUTS, "requests", "threshold"],
    ),
    "valve-changes": (commands.stream_valve_changes, ["measurements", "threshold"]),
    "request-feedback": (
        commands.stream_request_feedback,
        ["measurements", "requests"],
    ),
    "type-stats": (panels.stream_type_stats, _LOG_INPUTS),
    "window-stats": (panels.stream_window_stats, _LOG_INPUTS),
    "rolling-mean": (panels.stream_rolling_mean, _LOG_INPUTS),
    "activity-spells": (panels.stream_activity_spells, [*_LOG_INPUTS, "period"]),
}


def percentage(text: str) -> float:
    """Parse and validate a humidity threshold argument."""
    validate_threshold(threshold := float(text))
    return threshold


_ARGUMENTS: dict[str, dict[str, Any]] = {
    "store": {"help": "folder or URI of the store"},
    "messages": {"help": "file or folder of raw messages"},
    "format": {
        "choices": ["parquet", "jsonl"],
        "default": "parquet",
        "help": "of the messages",
    },
    "subscription": {"default": defaults.SUBSCRIPTION, "help": "MQTT topic filter"},
    "sensors": {"help": "Parquet file or folder of sensors"},
    "measurements": {"help": "Parquet file or folder of measurements"},
    "requests": {"help": "Parquet file or folder of button presses"},
    "dumps": {"help": "Parquet file or folder of dumped readings"},
    "cleanup_runs": {"help": "Parquet file or folder of the cleanups' start times"},
    "as-of": {"type": datetime.fromisoformat, "help": "UTC time that counts as now"},
    "since": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first day of the log",
    },
    "keep": {
        "type": int,
        "default": 1000,
        "help": "newest commits that must stay readable",
    },
    "since-version": {"type": int, "default": 1, "help": "oldest commit to look at"},
    "period": {
        "type": lambda minutes: timedelta(minutes=float(minutes)),
        "default": defaults.INACTIVITY_TIMEOUT,
        "help": "minutes of silence after which a sensor counts as gone",
    },
    "types": {"nargs": "*", "help": "sensor types to show; all if not given"},
    "sensor-ids": {"nargs": "*", "help": "sensors to chart; all if not given"},
    "sensor-id": {"help": "the one sensor whose history to show"},
    "from-log": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "at a job's first start, count the measurements that the store holds",
    },
    "threshold": {
        "type": percentage,
        "default": defaults.THRESHOLD,
        "help": "humidity, from 0 to 100, below which a sprinkler runs",
    },
    "pass-id": {
        "type": int,
        "help": "growing number of this pass, so that a retry sends nothing",
    },
    "job": {"choices": list(_STREAMING_JOBS)},
    "every": {
        "type": lambda seconds: timedelta(seconds=float(seconds)),
        "default": defaults.REFRESH_INTERVAL,
        "help": "seconds between two batches",
    },
    "once": {"action": "store_true", "help": "work off what has arrived, and stop"},
    "table": {
        "choices": list(STORED_TABLES),
        "metavar": "table",
        "help": "one of %(choices)s",
    },
    "query": {
        "choices": list(QUERIES),
        "metavar": "query",
        "help": "see 'dewline queries'",
    },
    "tables": {"help": "folder that holds <table>.parquet for each input table"},
    "output": {"help": "new folder to write the whole result to, as Parquet"},
}

_FEED_OPTIONS = "--format --subscription --as-of"
_VIEW_OPTIONS = "--types --sensor-ids --threshold"

_COMMANDS: dict[str, tuple[Callable[[Namespace], None], str]] = {
    "create": (_create, "store --sensors --measurements"),
    "load": (_load, "store --sensors --measurements"),
    "import-dumps": (_import_dumps, "store dumps"),
    "collect": (_collect, f"store messages {_FEED_OPTIONS}"),
    "cleanup": (_cleanup, "store --as-of --period"),
    "refresh": (_refresh, f"store {_VIEW_OPTIONS} --requests --pass-id"),
    "water": (_water, "store --requests --types --threshold --pass-id"),
    "cycle": (_cycle, f"store messages {_FEED_OPTIONS} --period {_VIEW_OPTIONS}"),
    "replay": (_replay, f"store messages cleanup_runs {_FEED_OPTIONS} --period"),
    "compact": (_compact, "store table --since"),
    "retired": (_list_unreferenced_folders, "store table --keep --since-version"),
    "rollup": (_rollup, "store"),
    "stream": (
        _run_stream,
        f"job store --messages --measurements --requests {_FEED_OPTIONS} --threshold --period "
        "--from-log --every --once",
    ),
    "show": (_show, "store table --output"),
    "query": (_run_query, f"query tables --as-of {_VIEW_OPTIONS} --sensor-id --output"),
    "queries": (_list_queries, ""),
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dewline", description="Sensor telemetry and irrigation."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        command = subcommands.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        command.set_defaults(run=handler)
        for argument in arguments.split():
            command.add_argument(argument, **_ARGUMENTS[argument.removeprefix("--")])
    subcommands.choices["query"].set_defaults(threshold=None)
    return parser
