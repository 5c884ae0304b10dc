"""File ingest: landed CSV sales files parsed by position into the raw feed table,
as a checkpointed stream or as a one-off batch load."""
