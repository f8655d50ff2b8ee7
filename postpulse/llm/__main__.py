"""Run one corpus operator over a folder of tables, and write its result as Parquet."""

import argparse

from postpulse.llm import queries
from postpulse.session import get_session

QUERIES = (
    queries.language_model_scores,
    queries.benchmark_leaks,
    queries.license_findings,
    queries.quality_scores,
    queries.secret_findings,
    queries.piece_ids,
    queries.exact_copies,
    queries.near_copies,
    queries.sentence_token_counts,
    queries.url_verdicts,
)


def main(argv: list[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m postpulse.llm", description=__doc__
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = get_session(f"postpulse {args.name}")
    queries_by_name[args.name](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
