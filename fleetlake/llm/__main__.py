"""Command-line interface: ``python -m fleetlake.llm QUERY --corpus FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from fleetlake.llm import queries
from fleetlake.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.near_duplicates,
        queries.license_scan,
        queries.secret_scan,
        queries.shard_manifest,
        queries.toxicity_scores,
        queries.quality_verdicts,
        queries.benchmark_leaks,
        queries.packed_pieces,
        queries.document_languages,
        queries.language_model_scores,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetlake.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        query_parser = subparsers.add_parser(name, help=query.__doc__.replace("``", ""))
        query_parser.add_argument(
            "--corpus", required=True, help="folder of Parquet tables"
        )
        query_parser.add_argument(
            "--output", help="new Parquet folder; without it, a preview is shown"
        )
    options = parser.parse_args(argv)
    result = QUERIES[options.query](
        build_session(f"fleetlake {options.query}"), options.corpus
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
