"""Run any job by name from the command line, or inspect its output.

Options are generated from each job's keyword parameters, so ``reconkit scd2_merge --help`` stays
in sync with the code.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import SparkSession

from reconkit import catalog
from reconkit.errors import DataCheckError
from reconkit.operators.validation import filter_failures
from reconkit.plans.undeclared import compare_csv_folders
from reconkit.session import build_session
from reconkit.sources.outputs import Outputs
from reconkit.streaming.runner import Pace

LOG = logging.getLogger("reconkit")

EXIT_BAD_INPUT = 1
EXIT_FAILED_CHECK = 3

_UNREADABLE_INPUT_PATTERN = re.compile(
    r"(?:FAILED_READ_FILE|MALFORMED_(?:CSV_)?RECORD).*"
)

# Jobs that report a PASS or FAIL status per row and therefore support --strict.
CHECKS = {
    "daily_control_totals",
    "failed_row_counts",
    "migration_sign_off",
    "quality_rule_report",
    "validate_row_counts",
    "validate_table_content",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    LOG.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"reconkit {arguments.command}"
    )
    try:
        return arguments.handler(spark, arguments)
    except (AnalysisException, DataCheckError, FileNotFoundError) as error:
        LOG.error("%s", error)
    except (Py4JJavaError, PySparkException) as error:
        read_errors = _UNREADABLE_INPUT_PATTERN.findall(str(error))
        if not read_errors:
            raise
        LOG.error("%s", " ".join(dict.fromkeys(read_errors)))
    return EXIT_BAD_INPUT


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    parameters = inspect.signature(arguments.job).parameters
    options = {
        name: value for name, value in vars(arguments).items() if name in parameters
    }
    if "pace" in parameters:
        options["pace"] = Pace(arguments.batch_bytes, arguments.poll_seconds)
    result = arguments.job(spark, **options)
    if arguments.output_dir and "output_dir" not in parameters:
        result = Outputs(spark, arguments.output_dir).write_csv(
            arguments.command, result
        )
    result.show(arguments.preview, truncate=False)
    if (
        arguments.command in CHECKS
        and arguments.strict
        and not filter_failures(result).isEmpty()
    ):
        return EXIT_FAILED_CHECK
    return 0


def _compare_csv(spark: SparkSession, arguments: argparse.Namespace) -> int:
    input_dirs = arguments.source_dir, arguments.target_dir
    report = compare_csv_folders(
        spark, *input_dirs, arguments.tables, arguments.output_dir
    )
    report.show(arguments.preview, truncate=False)
    return 0


def _show_output(spark: SparkSession, arguments: argparse.Namespace) -> int:
    df = Outputs(spark, arguments.output_dir).read(arguments.name)
    if arguments.order_by:
        df = df.orderBy(*arguments.order_by)
    df.show(arguments.preview, truncate=False)
    return 0


def _list_superseded(spark: SparkSession, arguments: argparse.Namespace) -> int:
    for folder in Outputs(spark, arguments.output_dir).superseded_folders(
        arguments.name
    ):
        print(folder)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("reconkit", description=__doc__.splitlines()[0])
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(name: str, text: str, handler: Callable) -> argparse.ArgumentParser:
        text = text.replace("``", "").replace("%", "%%")
        command = subparsers.add_parser(
            name, help=text.splitlines()[0], description=text
        )
        command.formatter_class = argparse.RawDescriptionHelpFormatter
        command.set_defaults(handler=handler)
        return command

    show = add_command("show", "Preview a stored output.", _show_output)
    show.add_argument("--order-by", nargs="+", metavar="COLUMN")
    _add_preview_argument(show)
    superseded = add_command(
        "superseded",
        "List the folders of an output that may be expired.",
        _list_superseded,
    )
    for command in (show, superseded):
        command.add_argument("output_dir", help="the folder that the job wrote to")
        command.add_argument(
            "name", help="the output, such as missing or end_to_end/report"
        )
    compare = add_command(
        "compare_csv_folders", inspect.getdoc(compare_csv_folders), _compare_csv
    )
    compare.add_argument("source_dir", help="the folder of the source's CSV tables")
    compare.add_argument("target_dir", help="the folder of the target's CSV tables")
    compare.add_argument(
        "--tables", nargs="+", required=True, help="the names of the tables"
    )
    compare.add_argument("--output-dir", required=True, help="where to write")
    _add_preview_argument(compare)
    for name, job in sorted(catalog.jobs().items()):
        _add_job_arguments(add_command(name, inspect.getdoc(job), _run_job), job)
    return parser


def _add_preview_argument(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--preview", type=int, default=20, metavar="ROWS", help="rows to print"
    )


def _add_job_arguments(command: argparse.ArgumentParser, job: catalog.Job) -> None:
    parameters = inspect.signature(job).parameters
    command.set_defaults(job=job)
    command.add_argument("data_dir", help="the folder of input tables")
    command.add_argument(
        "--output-dir", required="output_dir" in parameters, help="where to write"
    )
    if job.__name__ in CHECKS:
        help_text = f"exit with {EXIT_FAILED_CHECK} if a status is FAIL"
        command.add_argument("--strict", action="store_true", help=help_text)
    _add_preview_argument(command)
    for name, parameter in parameters.items():
        if name == "as_of":
            command.add_argument(
                "--as-of", type=_day, required=True, help="yyyy-mm-dd, or today"
            )
        elif isinstance(parameter.default, Pace):
            command.add_argument(
                "--batch-bytes", **_infer_option_kwargs(parameter.default.batch_bytes)
            )
            command.add_argument(
                "--poll-seconds", type=int, help="keep looking for new files"
            )
        elif parameter.default not in (None, parameter.empty):
            command.add_argument(
                f"--{name.replace('_', '-')}", **_infer_option_kwargs(parameter.default)
            )


def _infer_option_kwargs(default: Any) -> dict[str, Any]:
    """Infer an option's ``add_argument`` kwargs from the type of its default value."""
    match default:
        case bool():
            kwargs = {"action": argparse.BooleanOptionalAction}
        case tuple():
            kwargs = {"type": type(default[0]), "nargs": "+"}
        case date():
            kwargs = {"type": type(default).fromisoformat}
        case Decimal():
            kwargs = {"type": _decimal}
        case _:
            kwargs = {"type": type(default)}
    return {**kwargs, "default": default, "help": "default: %(default)s"}


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None
