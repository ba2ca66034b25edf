"""Run one corpus query on a data directory and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cloudspend.catalog import get_topic_queries
from cloudspend.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line, reusing the active session if there is one."""
    parser = ArgumentParser("python -m cloudspend.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in get_topic_queries("llm").items():
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.add_argument(
            "data_dir", help="holds documents.parquet and labels.parquet"
        )
        subparser.add_argument("output_dir", help="must not exist yet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
