"""Incremental ingestion: listing pages merged batch by batch or as a stream, and user
reviews streamed into the typed table and into running word counts."""
