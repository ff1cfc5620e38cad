"""Command-line interface: ``python -m flowsieve JOB DATA_DIR [options]``. Options come from the job's signature."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from flowsieve.jobs import all_jobs
from flowsieve.session import build_session

_SHOWN_ROWS, _SHOWN_WIDTH = 20, 40

type Reader = Callable[[argparse.Namespace], object]


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run one of ``jobs`` (the flow jobs by default), then show its first rows or write the full result to Parquet."""
    parser = argparse.ArgumentParser(
        prog="flowsieve",
        description="Spark jobs on network flows and attack detectors.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder with the input tables or files"
        )
        subparser.add_argument(
            "--save-as",
            metavar="PATH",
            help="write the returned rows to a new Parquet table",
        )
        params = list(inspect.signature(job).parameters.values())[2:]
        readers = {
            param.name: _add_option(
                subparser, param.name, param.annotation, param.default
            )
            for param in params
        }
        subparser.set_defaults(job=job, readers=readers)

    args = parser.parse_args(argv)
    try:
        options = {name: read(args) for name, read in args.readers.items()}
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("flowsieve").setLevel(logging.INFO)
    result = args.job(build_session(), args.data_dir, **options)
    if args.save_as:
        result.write.parquet(args.save_as)
    else:
        result.show(_SHOWN_ROWS, _SHOWN_WIDTH)


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: type, default: object
) -> Reader:
    """Add a parameter's flags (one per field for a dataclass) and return a function that reads its parsed value."""
    if dataclasses.is_dataclass(default):
        prefix = "" if name == "options" else f"{name}_"
        field_readers = {
            field.name: _add_option(
                parser, prefix + field.name, field.type, getattr(default, field.name)
            )
            for field in dataclasses.fields(default)
        }
        return lambda args: param_type(
            **{field: read(args) for field, read in field_readers.items()}
        )

    flag = "--" + name.replace("_", "-")
    if param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, type=_parse_comma_separated, default=default, metavar="A,B,..."
        )
    else:
        base_type = next(iter(typing.get_args(param_type)), param_type)
        parser.add_argument(
            flag, type=base_type, default=default, help=f"default: {default}"
        )
    return lambda args: getattr(args, name)


def _parse_comma_separated(text: str) -> tuple[str, ...]:
    return tuple(text.split(",")) if text else ()
