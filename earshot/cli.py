"""Command-line interface: ``earshot reports``, ``generate``, ``validate``, ``run`` and ``list``."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from earshot.jobs import JOBS, JOBS_BY_SUBJECT
from earshot.plans.core.batch import run_reports
from earshot.plans.quality.deliveries import validate_plays
from earshot.plans.synthetic import catalog, listening
from earshot.session import get_session
from earshot.sources.lines import read_lines
from earshot.sources.sinks import write_parquet

# Maps each job parameter to the ``run`` flag that sets it.
_JOB_OPTION_FLAGS = {
    "output_dir": "--output",
    "as_of": "--as-of",
    "since": "--since",
    "seed": "--seed",
    "zone": "--zone",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="earshot",
        description="Listening analytics for a music service. Times are UTC.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_reports_arguments(
        subparsers.add_parser(
            "reports", help="write the six reports and the enriched log from CSV files"
        )
    )
    _add_generate_arguments(
        subparsers.add_parser(
            "generate", help="write an invented catalog and play log as CSV files"
        )
    )
    _add_validate_arguments(
        subparsers.add_parser(
            "validate", help="check delivered play files and quarantine bad lines"
        )
    )
    _add_run_arguments(
        subparsers.add_parser("run", help="run one job on a folder of Parquet tables")
    )
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)
    options = parser.parse_args(argv)
    options.command(options)


def _add_reports_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--logs", required=True, help="CSV file or folder of plays")
    parser.add_argument(
        "--songs", required=True, help="CSV file or folder of the catalog"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder in which the seven result folders are replaced",
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )
    parser.add_argument(
        "--seed", type=int, default=0, help="decides which Happy songs are offered"
    )
    parser.add_argument(
        "--check-header",
        action="store_true",
        help="fail on a file whose header names other columns",
    )
    parser.add_argument(
        "--any-time-form",
        action="store_true",
        help="also read ISO 8601, day-first and epoch times",
    )
    parser.set_defaults(command=_reports)


def _reports(options: Namespace) -> None:
    paths = options.logs, options.songs, options.output
    kwargs = {
        name: getattr(options, name)
        for name in ("as_of", "seed", "check_header", "any_time_form")
    }
    run_reports(get_session(), *paths, **kwargs).show(truncate=False)


def _add_generate_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        required=True,
        help="folder for songs_metadata.csv and listening_logs.csv",
    )
    parser.add_argument("--songs", type=int, default=listening.SONG_COUNT)
    parser.add_argument("--listeners", type=int, default=listening.LISTENER_COUNT)
    parser.add_argument("--days", type=int, default=listening.DAY_COUNT)
    parser.add_argument(
        "--plays-per-day",
        type=float,
        default=listening.PLAYS_PER_DAY,
        help="mean per listener",
    )
    parser.add_argument(
        "--end",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )
    parser.add_argument("--genres", nargs="+", default=catalog.GENRES, metavar="GENRE")
    parser.add_argument("--moods", nargs="+", default=catalog.MOODS, metavar="MOOD")
    parser.add_argument("--seed", type=int, default=0)
    parser.set_defaults(command=_generate)


def _generate(options: Namespace) -> None:
    option_names = (
        "songs",
        "listeners",
        "days",
        "plays_per_day",
        "seed",
        "genres",
        "moods",
    )
    kwargs = {name: getattr(options, name) for name in option_names}
    listening.generate_inputs(get_session(), options.output, options.end, **kwargs)


def _add_validate_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--logs", required=True, help="CSV file or folder of plays")
    parser.add_argument(
        "--output",
        required=True,
        help="folder for accepted_plays, quarantined_lines and file_counts",
    )
    parser.set_defaults(command=_validate)


def _validate(options: Namespace) -> None:
    file_counts = validate_plays(
        read_lines(get_session(), options.logs), options.output
    )
    write_parquet(file_counts, f"{options.output}/file_counts").show(truncate=False)


def _add_run_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from `earshot list`"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with listening_logs.parquet and the other tables",
    )
    parser.add_argument(
        "--result",
        help="new folder for the returned rows as Parquet; default: show the first",
    )
    parser.add_argument(
        "--output",
        dest="output_dir",
        help="folder for what the job writes and keeps between runs",
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the end of the reported period; default: now",
    )
    parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="skip the messages received before this time",
    )
    parser.add_argument("--seed", type=int)
    parser.add_argument("--zone", help="a time zone such as Europe/Lisbon")
    parser.set_defaults(command=_run)


def _run(options: Namespace) -> None:
    job = JOBS[options.job]
    kwargs = {
        name: getattr(options, name)
        for name in _JOB_OPTION_FLAGS
        if getattr(options, name) is not None
    }
    parameters = inspect.signature(job).parameters
    if unsupported_flags := [
        _JOB_OPTION_FLAGS[name] for name in kwargs if name not in parameters
    ]:
        raise SystemExit(
            f"{options.job} does not take {' or '.join(unsupported_flags)}."
        )
    if "as_of" in parameters:
        kwargs.setdefault("as_of", datetime.now(UTC))
    result_df = job(get_session(options.job), options.data, **kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()


def _list(_: Namespace) -> None:
    lines = []
    for subject, jobs in JOBS_BY_SUBJECT.items():
        lines += [
            subject,
            *(
                f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
        ]
    print("\n".join(lines))
