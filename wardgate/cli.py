"""Command-line interface: `python -m wardgate COMMAND --data DIR --output DIR`."""

import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from wardgate import storage
from wardgate.catalog import hospital_catalog, load_catalog
from wardgate.commands import COMMANDS, Site
from wardgate.errors import WardgateError
from wardgate.session import build_session


def build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument("--data", default=".", help="folder of the input tables")
    common.add_argument(
        "--output", required=True, help="folder below which all outputs are written"
    )
    common.add_argument(
        "--catalog", help="folder of a catalog to use instead of the built-in one"
    )
    common.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    parser = ArgumentParser(
        prog="wardgate", description="Contract-governed ingestion and change capture."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, parents=[common], help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result as JSON and return the exit status."""
    args = build_parser().parse_args(argv)
    try:
        catalog = load_catalog(args.catalog) if args.catalog else hospital_catalog()
        result = args.handler(
            Site(build_session(args.master), catalog, args.data, args.output), args
        )
    except WardgateError as error:
        print(f"wardgate: {error}", file=sys.stderr)
        return 1
    print(storage.to_json(result, indent=2))
    return 0
