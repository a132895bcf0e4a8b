"""DuckDB reference queries for the expected output of the jobs in ``replication``."""

REPLICATE_TABLE = (
    "SELECT * REPLACE (l_linenumber::BIGINT AS l_linenumber) FROM lineitem"
)
