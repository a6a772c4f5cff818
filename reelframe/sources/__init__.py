"""Readers for the raw deliveries and writers for cleaned and result tables."""

from reelframe.sources.readers import (
    FEED_SCHEMA, LINK_COLUMNS, RATING_COLUMNS, TITLE_COLUMNS, MissingColumnError,
    MissingInputError, read_feed, read_or_empty, read_text_shards, shard_paths, table_path, text_schema,
)
from reelframe.sources.sinks import (
    data_files, fingerprint, materialize, path_exists, read_table, remove_own, write_table,
)

__all__ = [
    "FEED_SCHEMA", "LINK_COLUMNS", "RATING_COLUMNS", "TITLE_COLUMNS", "MissingColumnError",
    "MissingInputError", "read_feed", "read_or_empty", "read_text_shards", "shard_paths", "table_path",
    "text_schema", "data_files", "fingerprint", "materialize", "path_exists", "read_table", "remove_own",
    "write_table",
]
