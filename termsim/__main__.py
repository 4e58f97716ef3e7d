"""Command line: rank terms similar to a query term over a line source.

    spark-submit -m termsim similar-terms SOURCE QUERY [--output DIR]

SOURCE is a text file, folder or glob of corpus lines or, with ``--tables``, a
folder of landed Parquet tables holding ``corpus_lines.parquet``. The ranking is
written to DIR (default ``output``), which must not exist yet. Both can be on any
storage that Spark reaches.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from termsim.operators.similarity import similar_terms
from termsim.sources.lines import read_corpus, read_corpus_lines
from termsim.sources.sinks import write_ranking


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="termsim", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rank = sub.add_parser("similar-terms", help="rank entity terms by similarity to a query term")
    rank.add_argument("source", help="line files, or a folder holding corpus_lines.parquet")
    rank.add_argument("--tables", action="store_true", help="the source is a folder of landed tables")
    rank.add_argument("query", help="the query term, matched exactly")
    rank.add_argument("--output", default="output", help="new folder for the ranking")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = (
        SparkSession.builder.appName("termsim-similar-terms")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    lines = (read_corpus_lines if args.tables else read_corpus)(spark, args.source)
    try:
        write_ranking(similar_terms(lines, args.query), args.output)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        print(f"output folder already exists: {args.output}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
