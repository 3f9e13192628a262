"""Run one corpus operator on a folder of tables: ``python -m linegauge.llm NAME TABLES OUTPUT``."""

import argparse
from collections.abc import Sequence

from linegauge.llm import queries
from linegauge.session import build_session

_QUERIES = {
    query.__name__: query
    for query in (
        queries.weak_supervision_quality,
        queries.language_id,
        queries.toxicity_scores,
        queries.licence_scan,
        queries.minhash_near_dedup,
        queries.substring_dedup,
        queries.suffix_array_dedup,
        queries.benchmark_decontamination,
        queries.pii_surrogates,
        queries.bpe_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a named query and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m linegauge.llm", description=__doc__
    )
    parser.add_argument("name", choices=list(_QUERIES))
    parser.add_argument(
        "tables",
        help="folder with documents.parquet and, where needed, benchmark and labels",
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    _QUERIES[args.name](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
