"""CLI entry point for the corpus queries: ``python -m bordereau.llm <query> <source> [options]``."""

from bordereau.cli import main
from bordereau.llm import queries

QUERIES = (
    queries.bpe_round_trip,
    queries.exact_dedup,
    queries.packed_pieces,
    queries.toxicity_scores,
    queries.language_predictions,
    queries.token_store_round_trip,
    queries.nearest_neighbours,
    queries.balanced_shards,
    queries.simhash_classes,
    queries.substring_dedup,
    queries.manifest_audit,
    queries.url_verdicts,
    queries.ranked_documents,
)

if __name__ == "__main__":
    main(jobs={query.__name__: query for query in QUERIES})
