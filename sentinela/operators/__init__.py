"""DataFrame -> DataFrame operators: ingest, keyed merges, categorisation, place search, reports."""
