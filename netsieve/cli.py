"""Command-line interface: each job is a subcommand, with its keyword arguments as options."""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from netsieve.operators.intent_files import FAILURE_EXIT_CODE
from netsieve.operators.selection import Selector
from netsieve.plans import (
    addressing,
    audit,
    designs,
    ingestion,
    inventory,
    learning,
    rendering,
    snapshots,
    submissions,
    topology,
    validation,
)
from netsieve.session import build_session
from netsieve.sources.fleet import Locations, SnapshotFolder
from netsieve.sources.folders import HostFolder, WorkingCopy
from netsieve.sources.reports import Report
from netsieve.sources.results import Results
from netsieve.streaming import changes, readings
from netsieve.streaming.runner import StreamOptions

LINT_EXIT_CODE = 1
USAGE_EXIT_CODE = 2

_JOB_MODULES = (
    validation,
    ingestion,
    submissions,
    inventory,
    snapshots,
    audit,
    rendering,
    designs,
    addressing,
    topology,
    learning,
    readings,
    changes,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name.replace("_", "-"): job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Jobs that can block a release, mapped to the predicate for failing rows and the exit code.
_FAILURE_CONDITIONS = {
    validation.check_section: ("NOT is_valid", FAILURE_EXIT_CODE),
    validation.fleet_gate: ("scope = 'fleet' AND NOT passed", FAILURE_EXIT_CODE),
    validation.check_devices: ("status = 'FAILED'", FAILURE_EXIT_CODE),
    ingestion.lint_intent_files: ("level = 'error'", LINT_EXIT_CODE),
}


class _SelectorAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, values[0] if len(values) == 1 else values)


class _PairsAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(
            namespace, self.dest, dict(value.partition("=")[::2] for value in values)
        )


# argparse settings by keyword argument type. Arguments of other types are for Python callers only.
_OPTIONS = {
    str: {},
    str | None: {},
    rendering.Overrides: {"metavar": "PARQUET"},
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    Sequence[str]: {"nargs": "*"},
    Sequence[int]: {"nargs": "+", "type": int},
    Selector: {"nargs": "*", "action": _SelectorAction, "metavar": "PATTERN_OR_NAME"},
    rendering.Blocks: {"nargs": "+", "action": _PairsAction, "metavar": "NAME=TEXT"},
    Mapping[str, str]: {"nargs": "+", "action": _PairsAction, "metavar": "KEY=VALUE"},
}


def _add_input_options(subparser: argparse.ArgumentParser) -> None:
    group = subparser.add_argument_group("inputs")
    group.add_argument(
        "--tables", metavar="DIR", help="folder of the fleet's Parquet tables"
    )
    intent = group.add_mutually_exclusive_group()
    intent.add_argument(
        "--intent", metavar="DIR", help="working copy of HOST/HOST_SECTION.yml"
    )
    intent.add_argument(
        "--host-folder", metavar="DIR", help="intent files of the host so named"
    )
    group.add_argument(
        "--intent-hosts",
        default="*",
        metavar="PATTERN",
        help="which folders of --intent to read",
    )
    group.add_argument(
        "--inventory", metavar="DIR", help="folder of YAML inventory files"
    )
    group.add_argument(
        "--rules", metavar="DIR", help="folder of YAML schemas and vocabularies"
    )
    group.add_argument(
        "--upload",
        nargs=3,
        metavar=("DIR", "NETWORK", "SNAPSHOT"),
        help="folder of device configs, and the snapshot that they are",
    )
    group.add_argument(
        "--earlier", metavar="DIR", help="results of earlier jobs, to build on"
    )
    group.add_argument(
        "--from-configs",
        action="store_true",
        help="take interfaces from configs, not readings",
    )


def _add_common_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    group = subparser.add_argument_group("outputs")
    group.add_argument("--out", metavar="DIR", help="folder of the result tables")
    group.add_argument(
        "--report", metavar="NAME", help="also write as Parquet, JSON and CSV"
    )
    group.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    group.add_argument(
        "--where", default="true", metavar="SQL", help="which rows to print"
    )
    group.add_argument(
        "--raw", metavar="COLUMN", help="print only this column, as plain text"
    )


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for parameter in inspect.signature(job).parameters.values():
        if parameter.annotation is StreamOptions:
            subparser.add_argument("--files-per-batch", type=int, metavar="N")
            subparser.add_argument(
                "--every", help="keep running at this pace, like '1 minute'"
            )
        elif (
            parameter.kind is parameter.KEYWORD_ONLY
            and parameter.annotation in _OPTIONS
        ):
            flag = f"--{parameter.name.replace('_', '-')}"
            group = subparser.add_mutually_exclusive_group()
            kwargs = {"default": parameter.default, **_OPTIONS[parameter.annotation]}
            group.add_argument(flag, help="default: %(default)s", **kwargs)
            if parameter.annotation == Selector:
                group.add_argument(
                    f"{flag}-table", metavar="PARQUET", help="the same as a table"
                )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "netsieve", description="Validate, audit and render a fleet."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_job_options(subparser, job)
        _add_input_options(subparser)
        _add_common_options(subparser)
    subparser = subparsers.add_parser(
        "read", help="Print a result table that a job has stored."
    )
    subparser.add_argument("table", help="its name, such as configs")
    _add_common_options(subparser)
    subparser = subparsers.add_parser(
        "locate", help="Print the folder of a result's latest version."
    )
    subparser.add_argument("name", help="its name, such as working_copy")
    subparser.add_argument(
        "--out", required=True, metavar="DIR", help="folder of the results"
    )
    subparser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    return parser


def _run_job(
    job: Callable[..., DataFrame], args: argparse.Namespace, out: Results
) -> DataFrame:
    if args.intent_hosts != "*" and not args.intent:
        raise ValueError("--intent-hosts chooses among the folders of --intent")
    working_copy = args.intent and WorkingCopy(args.intent, args.intent_hosts)
    source = Locations(
        tables=args.tables,
        intent=HostFolder(args.host_folder) if args.host_folder else working_copy,
        inventory=args.inventory,
        rules=args.rules,
        snapshot=SnapshotFolder(*args.upload) if args.upload else None,
        earlier=args.earlier,
        from_configs=args.from_configs,
    )
    parameters = inspect.signature(job).parameters
    options = {name: getattr(args, name) for name in parameters if name in args}
    for name in options:
        if path := getattr(args, f"{name}_table", None):
            options[name] = out.spark.read.parquet(path)
    if "options" in parameters:
        options["options"] = StreamOptions(args.files_per_batch, args.every)
    if "out_dir" in parameters:
        print(f"results go to {out.folder}", file=sys.stderr)
        return job(out.spark, source, out.folder, **options)
    result = job(out.spark, source, **options)
    return out.table(job.__name__).replace(result) if args.out else result


def _print_result(result: DataFrame, args: argparse.Namespace) -> None:
    filtered = result.filter(args.where)
    if args.raw:
        for (value,) in filtered.select(args.raw).take(args.show):
            print(value)
    elif args.show:
        filtered.show(args.show, truncate=120)


def _run(args: argparse.Namespace) -> int:
    if args.command == "locate":
        print(
            Results(build_session(args.master), args.out)
            .versions(args.name)
            .latest_folder()
        )
        return 0
    job = JOBS.get(args.command)
    if not args.out and (args.report or not job):
        raise ValueError("name the folder of the results with --out")
    out = Results(build_session(args.master), args.out)
    result = _run_job(job, args, out) if job else out.read(args.table)
    if args.report:
        Report(out, args.report).replace(result)
    _print_result(result, args)
    failure_filter, exit_code = _FAILURE_CONDITIONS.get(job, (None, 0))
    return (
        exit_code
        if failure_filter and not result.filter(failure_filter).isEmpty()
        else 0
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print the first rows of its result, and return the exit code."""
    try:
        return _run(_parser().parse_args(argv))
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        first_line, _, _ = str(error).strip().partition("\n")
        print(f"netsieve: {first_line}", file=sys.stderr)
        return USAGE_EXIT_CODE
