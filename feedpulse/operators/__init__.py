"""DataFrame operators: parse, dedup, metrics, documents, reports, archives."""
