"""DataFrame operators: ingest, parsing, counting, closest relatives, reports, sketches."""
