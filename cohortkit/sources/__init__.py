"""Input schemas, validated reads and output writers."""

from cohortkit.sources.tables import (DECLARED, Inputs, SchemaMismatch, check_schema,
                                      read_lookup, read_table, table_path)
from cohortkit.sources.sinks import (append_typed, checkpointed, conform, publish_split_views,
                                     publish_view, reads_from, replace_table, write_clustered,
                                     write_split)

__all__ = ["DECLARED", "Inputs", "SchemaMismatch", "check_schema", "read_lookup", "read_table",
           "table_path", "append_typed", "checkpointed", "conform", "publish_split_views",
           "publish_view", "reads_from", "replace_table", "write_clustered", "write_split"]
