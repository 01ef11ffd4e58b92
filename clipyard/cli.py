"""Run any job from the command line: ``python -m clipyard JOB FOLDER [options]``.

Each job's options are generated from its function's optional parameters.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Iterable, Mapping, Sequence
from numbers import Number
from pathlib import Path
from types import UnionType

from pyspark.sql import SparkSession

from clipyard.catalog import Job, jobs
from clipyard.session import session_builder
from clipyard.storage.table import publish
from clipyard.streaming.live_tables import LiveWarehouse

_OPTION_HELP = {
    "store": "the warehouse to change; without it, this is a trial run on a private copy",
    "output": "the folder for the job's own tables; without it, a new scratch folder",
    "channel_ids": "the channels to load, instead of those in the table channel_requests",
    "authors": "the commenters to erase, instead of those behind spam campaigns",
    "strict": "fail before writing if a key is stored already",
    "interval": "keep polling at this interval, such as '1 minute'",
    "files_per_batch": "the most files in one micro-batch",
    "resume": "add only what the database lacks, instead of requiring an empty one",
    "numbers": "the questions to answer; without it, all ten",
}


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: Mapping[str, Job] | None = None,
) -> None:
    offered = offered or jobs()
    options = vars(build_parser(offered).parse_args(argv))
    job_name, folder, save_path, num_rows = (
        options.pop(name) for name in ("job", "folder", "save", "show")
    )
    logging.basicConfig()
    logging.getLogger("clipyard").setLevel(logging.INFO)
    spark = spark or session_builder(f"clipyard {job_name}").getOrCreate()

    source = LiveWarehouse(spark, folder) if options.pop("live") else folder
    result_df = offered[job_name](spark, source, **options)
    if save_path:
        result_df = publish(result_df, save_path)
    result_df.show(num_rows, truncate=60)


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("clipyard", description="Data jobs on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (offered or jobs()).items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("folder", help="the folder that the job works on")
        subparser.add_argument(
            "--live", action="store_true", help="stream_ingest keeps that folder"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result as a table"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is not inspect.Parameter.empty:
            kwargs = _argument_kwargs(type_hints[name])
            if name in _OPTION_HELP:
                kwargs["help"] = _OPTION_HELP[name]
            elif isinstance(parameter.default, str | Number):
                kwargs["help"] = f"default: {parameter.default}"
            parser.add_argument(
                f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **kwargs
            )


def _argument_kwargs(type_hint: typing.Any) -> dict[str, typing.Any]:
    """Return the ``add_argument`` keyword arguments for an option of the given type.

    Mappings are read from JSON files to keep secrets off the command line.
    """
    if isinstance(type_hint, UnionType):
        type_hint = typing.get_args(type_hint)[0]
    if type_hint is bool:
        return {"action": "store_true"}
    if typing.get_origin(type_hint) is Iterable:
        return {"type": typing.get_args(type_hint)[0], "nargs": "+"}
    if typing.get_origin(type_hint) is Mapping:
        return {"type": _read_json_file, "metavar": "JSON_FILE"}
    return {"type": type_hint}


def _read_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))
