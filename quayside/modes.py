"""Write modes for loading a batch into its destination."""

# Append all rows.
APPEND = "append"
# Full refresh: batch 1 of a read truncates the destination, and later batches append.
TRUNCATE_INSERT = "truncate_insert"
# Update rows with a matching key and insert the rest.
UPSERT = "upsert"
# Insert only rows with a new key. Equivalent to an upsert with no update columns.
INSERT_ONLY = "insert_only"
# Insert only rows that have no identical row in the destination.
KEYLESS_INSERT = "keyless_insert"

# Modes allowed in a stream's configuration.
STREAM_MODES = (APPEND, TRUNCATE_INSERT, UPSERT, KEYLESS_INSERT)
WRITE_MODES = (*STREAM_MODES, INSERT_ONLY)
# Modes that compare a batch against the destination's existing rows.
COMPARISON_MODES = frozenset({UPSERT, INSERT_ONLY, KEYLESS_INSERT})


def validate_write_mode(mode: str) -> None:
    if mode not in WRITE_MODES:
        raise ValueError(
            f"unknown write mode {mode!r}; use one of {', '.join(WRITE_MODES)}"
        )
