"""Spark jobs over delimited text exports of sky catalogues.

An input is a file, a folder, a glob or a comma-separated list of these, plain or compressed.
With --strict, a job fails on a line that it would otherwise leave out.
"""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.options import add_options, get_option_kwargs, option_name
from skyledger.plans.catalog.cuts import run_catalog_job
from skyledger.plans.exposures.calibration import run_calibration_job
from skyledger.plans.folders.inventory import run_line_count_job
from skyledger.plans.folders.report import run_folder_job
from skyledger.plans.photometry.incremental import append_new_pairs
from skyledger.plans.photometry.join import run_join_job
from skyledger.plans.sky.chunks import run_chunk_job
from skyledger.registry import QUERIES
from skyledger.session import build_session
from skyledger.sources.archive import READERS, archive_files
from skyledger.sources.text import read_lines
from skyledger.streaming.watch import WATCHES, Watch

Command = Callable[[Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, by default that of the process."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="skyledger: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (FileExistsError, ValueError) as problem:
        raise SystemExit(f"skyledger: {problem}") from problem


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each leaves its function in ``run``."""
    parser = ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has chosen one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(name: str, run: Command, *positionals: str) -> ArgumentParser:
        command = commands.add_parser(
            name, help=_get_doc_summary(run), description=_get_doc_summary(run)
        )
        command.set_defaults(run=run)
        for positional in positionals:
            command.add_argument(positional)
        return command

    add_options(add("catalog", _catalog, "input", "output"), run_catalog_job)
    add_options(add("join", _join, "measurements", "objects", "output"), run_join_job)
    add_options(add("folder", _folder, "input", "output"), run_folder_job)
    add("append", _append, "measurements", "objects", "output")
    add("chunks", _chunks, "measurements", "objects", "output")
    add_options(
        add("calibrate", _calibrate, "measurements", "output"), run_calibration_job
    )
    _add_result_options(add("lines", _lines, "input"))
    archive = add("archive", _archive, "data_dir")
    for table in READERS:
        archive.add_argument(option_name(table), metavar="INPUT")

    add("list", _list)
    _add_function_subcommands(add("query", _query), QUERIES)
    watches = {watch.__name__.replace("_", "-"): watch for watch in WATCHES}
    for job in _add_function_subcommands(add("watch", _watch), watches):
        job.add_argument(
            "--every", metavar="INTERVAL", help="keep running, such as every '1 minute'"
        )
    return parser


def _add_function_subcommands(
    command: ArgumentParser, functions: Mapping[str, Callable]
) -> list[ArgumentParser]:
    """Add a subcommand per function of a session, some folders and options; it leaves it in ``function``."""
    choices = command.add_subparsers(required=True, metavar="NAME")
    for name, function in functions.items():
        choice = choices.add_parser(
            name,
            help=_get_doc_summary(function),
            description=_get_doc_summary(function),
        )
        choice.set_defaults(function=function)
        for folder_name in _get_folder_params(function):
            choice.add_argument(folder_name)
        add_options(choice, function)
        _add_result_options(choice)
    return list(choices.choices.values())


def _catalog(arguments: Namespace) -> None:
    """Count the catalogue lines that pass three cuts, and save the ids that pass the first."""
    options = get_option_kwargs(arguments, run_catalog_job)
    report = run_catalog_job(
        _create_session(arguments), arguments.input, arguments.output, **options
    )
    print(json.dumps(report.first().asDict()))


def _join(arguments: Namespace) -> None:
    """Attach its object's position to every measurement, and save the joined lines."""
    inputs = arguments.measurements, arguments.objects
    report = run_join_job(
        _create_session(arguments), *inputs, arguments.output, arguments.strict
    )
    shown = (
        "n_forced_lines",
        "n_object_lines",
        "n_pairs",
        "n_saved",
        "preview_pairs",
        "preview_lines",
    )
    print(json.dumps({name: getattr(report, name) for name in shown}))


def _folder(arguments: Namespace) -> None:
    """Sum the second field of every file, and save one report line per file."""
    options = get_option_kwargs(arguments, run_folder_job)
    report = run_folder_job(
        _create_session(arguments), arguments.input, arguments.output, **options
    )
    print(json.dumps({"n_files": report.n_files}))


def _append(arguments: Namespace) -> None:
    """Extend a saved join by the pairs that files not seen before add."""
    spark = _create_session(arguments)
    inputs = [
        read_lines(spark, paths)
        for paths in (arguments.measurements, arguments.objects)
    ]
    print(json.dumps({"run_no": append_new_pairs(*inputs, arguments.output)}))


def _chunks(arguments: Namespace) -> None:
    """Rewrite both exports as a pair of folders per sky chunk, each of which can be joined alone."""
    manifest = run_chunk_job(
        _create_session(arguments),
        arguments.measurements,
        arguments.objects,
        arguments.output,
    )
    print(json.dumps({"n_chunks": manifest.count()}))


def _calibrate(arguments: Namespace) -> None:
    """Find each exposure's gain, and store the measurements corrected for clouds."""
    options = get_option_kwargs(arguments, run_calibration_job)
    calibrated = run_calibration_job(
        _create_session(arguments), arguments.measurements, arguments.output, **options
    )
    print(json.dumps({"n_measurements": calibrated.count()}))


def _lines(arguments: Namespace) -> None:
    """Count the lines of every file, with the blank and the short ones."""
    _save_or_show(
        run_line_count_job(_create_session(arguments), arguments.input), arguments
    )


def _archive(arguments: Namespace) -> None:
    """Store delivered text files as the tables that the queries read."""
    inputs = {table: paths for table in READERS if (paths := getattr(arguments, table))}
    if not inputs:
        raise ValueError(f"give at least one of {', '.join(map(option_name, READERS))}")
    archive_files(_create_session(arguments), arguments.data_dir, inputs)


def _list(_: Namespace) -> None:
    """Name all queries and what they do."""
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {_get_doc_summary(query)}")


def _query(arguments: Namespace) -> None:
    """Run a query on a folder of tables."""
    _save_or_show(_call_function(arguments), arguments)


def _watch(arguments: Namespace) -> None:
    """Process the files that have arrived in a folder since the last call, or keep doing so."""
    job, stream = _call_function(arguments)
    job.start(stream, arguments.every).awaitTermination()
    _save_or_show(job.result(), arguments)


def _call_function(arguments: Namespace) -> DataFrame | Watch:
    function = arguments.function
    folders = [getattr(arguments, name) for name in _get_folder_params(function)]
    return function(
        _create_session(arguments), *folders, **get_option_kwargs(arguments, function)
    )


def _create_session(arguments: Namespace) -> SparkSession:
    if malformed := [setting for setting in arguments.conf if "=" not in setting]:
        raise ValueError(f"--conf takes NAME=VALUE, got {malformed[0]!r}")
    return build_session(
        arguments.master, dict(setting.split("=", 1) for setting in arguments.conf)
    )


def _add_result_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--save",
        metavar="FOLDER",
        help="store the whole result as Parquet instead of showing it",
    )
    command.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show (default: %(default)s)",
    )


def _save_or_show(result: DataFrame, arguments: Namespace) -> None:
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows, truncate=False)


def _get_folder_params(function: Callable) -> list[str]:
    _, *parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
