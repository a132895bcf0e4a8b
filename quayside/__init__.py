"""Quayside loads batches and streams into tables idempotently, so replays neither duplicate nor lose rows."""

from quayside.errors import (
    AmbiguousMerge,
    BadValue,
    ConcurrentWrite,
    LandingError,
    MissingDestination,
    RetryableFailure,
    SchemaMismatch,
    UnloadableType,
    with_retries,
)
from quayside.functions.durations import cast_durations
from quayside.operators.conform import conform, conform_checked, json_text_columns
from quayside.operators.merge import merge
from quayside.session import build_session
from quayside.sinks.backlog import land_deliveries
from quayside.sinks.batches import BatchId, write_batch, write_source
from quayside.sinks.destination import Destination
from quayside.sinks.exports import export
from quayside.sinks.incremental import sync_changes
from quayside.sinks.sync import sync
from quayside.sinks.upkeep import compact, superseded_files
from quayside.sources.schemas import DeclaredColumn, destination_schema, landing_schema
from quayside.streaming.sinks import write_stream

__all__ = [
    "AmbiguousMerge",
    "BadValue",
    "BatchId",
    "ConcurrentWrite",
    "DeclaredColumn",
    "Destination",
    "LandingError",
    "MissingDestination",
    "RetryableFailure",
    "SchemaMismatch",
    "UnloadableType",
    "build_session",
    "cast_durations",
    "compact",
    "conform",
    "conform_checked",
    "destination_schema",
    "export",
    "json_text_columns",
    "land_deliveries",
    "landing_schema",
    "merge",
    "superseded_files",
    "sync",
    "sync_changes",
    "with_retries",
    "write_batch",
    "write_source",
    "write_stream",
]
