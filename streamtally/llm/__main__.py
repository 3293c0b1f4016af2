"""Command-line interface: ``python -m streamtally.llm QUERY --data PATH --output PATH``."""

import argparse
import inspect
from collections.abc import Sequence

from streamtally.llm import queries
from streamtally.session import session_builder

QUERIES = (
    queries.quality_verdicts,
    queries.cross_site_line_dedup,
    queries.ngram_jaccard_join,
    queries.paragraph_minhash_dedup,
    queries.suffix_array_dedup,
    queries.embedding_near_dedup,
    queries.toxicity_scores,
    queries.secret_findings,
    queries.bpe_round_trip,
    queries.best_fit_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its full result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m streamtally.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, metavar="PATH", help="the folder of tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="PATH",
            help="a new Parquet folder for the result",
        )
        if query is queries.secret_findings:
            subparser.add_argument(
                "--folder", metavar="PATH", help="the ledger, to keep it between runs"
            )
        subparser.set_defaults(query=query)
    options = vars(parser.parse_args(argv))
    query, data_dir, output_path = (
        options.pop(name) for name in ("query", "data", "output")
    )
    query(session_builder().getOrCreate(), data_dir, **options).write.parquet(
        output_path
    )


if __name__ == "__main__":
    main()
