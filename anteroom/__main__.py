"""Run one of the ready-made queries from the command line."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence

from anteroom.plans import get_all_queries
from anteroom.session import build_session


def main(
    argv: Sequence[str] | None = None,
    queries: Mapping[str, Callable] | None = None,
    package: str = "anteroom",
) -> None:
    parser = argparse.ArgumentParser(prog=f"python -m {package}", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in sorted((queries or get_all_queries()).items()):
        summary = inspect.getdoc(query).replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("folder", help="folder with the site's tables")
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        if "output" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--output", required=True, help="folder that receives the stored tables"
            )
        else:
            subparser.add_argument(
                "--save",
                metavar="FOLDER",
                help="new folder that receives the result as Parquet",
            )
        subparser.set_defaults(query=query)

    args = parser.parse_args(argv)
    spark = build_session()
    if "output" in args:
        result = args.query(spark, args.folder, output=args.output)
    else:
        result = args.query(spark, args.folder)
        if args.save:
            result.write.parquet(args.save)
            result = spark.read.parquet(args.save)
    result.show(args.show)


if __name__ == "__main__":
    main()
