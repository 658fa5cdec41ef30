"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from stopclock.commands import COMMANDS, LIVE_TABLES, STAGES_BY_NAME
from stopclock.errors import StopclockError
from stopclock.ml.lateness import build_classifiers, build_regressors
from stopclock.ml.learners import MAX_FOREST_DEPTH
from stopclock.queries.catalogue import QUERIES
from stopclock.session import build_session
from stopclock.sources.folder import DataFolder
from stopclock.streaming.runner import FILES_PER_BATCH

# Maps each command parameter to its argparse argument name and settings.
OPTIONS = {
    "raw": ("--raw", {"required": True, "help": "the folder of raw tables"}),
    "output": (
        "--output",
        {"required": True, "help": "the folder of derived tables, reports and models"},
    ),
    "stage": ("stage", {"choices": STAGES_BY_NAME}),
    "strict": (
        "--strict",
        {
            "action": "store_true",
            "help": "make timetable_clean fail on an unreadable time",
        },
    ),
    "load_id": (
        "--load-id",
        {
            "required": True,
            "help": "a name for this load; use it again to repeat the load",
        },
    ),
    "classifier": (
        "--classifier",
        {
            "choices": build_classifiers(),
            "help": "fit and save this one without comparing",
        },
    ),
    "regressor": (
        "--regressor",
        {
            "choices": build_regressors(),
            "help": "fit and save this one without comparing",
        },
    ),
    "forest_depth": (
        "--forest-depth",
        {
            "type": int,
            "choices": range(1, MAX_FOREST_DEPTH + 1),
            "metavar": "LEVELS",
            "help": "how deep the forest's trees may grow (default: %(default)s)",
        },
    ),
    "corrected": (
        "--corrected",
        {
            "action": "store_true",
            "help": "use the classifier that train-corrected saved",
        },
    ),
    "live_table": ("live_table", {"choices": LIVE_TABLES}),
    "landing": (
        "--landing",
        {"required": True, "help": "the folder in which new files appear"},
    ),
    "every": (
        "--every",
        {"help": "keep running and look for files this often, such as '30 seconds'"},
    ),
    "batch_files": (
        "--batch-files",
        {"type": int, "default": FILES_PER_BATCH, "help": "the most files per batch"},
    ),
    "query": (
        "query",
        {"choices": QUERIES, "metavar": "NAME", "help": f"one of {', '.join(QUERIES)}"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="stopclock", description="Bus reliability analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(command).parameters.values():
            flag, settings = OPTIONS[parameter.name]
            default = (
                {}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(flag, **settings, **default)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--single-line-csv",
            action="store_true",
            help="promise that no raw CSV field holds a line break, so that large files aren't searched for one",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    num_rows = options.pop("show")
    single_line = options.pop("single_line_csv")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stopclock").setLevel(logging.INFO)

    spark = build_session()
    if "output" in options:
        options["output"] = DataFolder(spark, options["output"])
    if "raw" in options:
        options["raw"] = DataFolder(spark, options["raw"], line_breaks=not single_line)
    try:
        result_df = COMMANDS[command](**options)
    except StopclockError as error:
        print(f"stopclock {command}: {error}", file=sys.stderr)
        return 1
    if result_df is not None and num_rows:
        result_df.show(num_rows, truncate=32)
    return 0
