"""Test that failures are classified as permanent or retryable, and that only retryable ones are retried."""

from datetime import timedelta
from decimal import Decimal

import pytest

from quayside import (
    BadValue,
    Destination,
    LandingError,
    MissingDestination,
    RetryableFailure,
    SchemaMismatch,
    UnloadableType,
    cast_durations,
    errors,
    json_text_columns,
    landing_schema,
    with_retries,
    write_batch,
)
from quayside.modes import TRUNCATE_INSERT, UPSERT
from quayside.plans.acknowledged import acknowledged_load, shipment_schema
from quayside.sources.files import Folder
from tests.support import assert_values, create_df, write_tables

NAN = float("nan")


@pytest.fixture(autouse=True)
def pauses(monkeypatch) -> list[float]:
    sleep_durations = []
    monkeypatch.setattr(errors, "sleep", sleep_durations.append)
    return sleep_durations


@pytest.mark.parametrize("mode", [TRUNCATE_INSERT, UPSERT])
def test_invalid_map_key_is_permanent_failure(spark, tmp_path, mode):
    destination = Destination.create(spark, tmp_path, "id bigint, bands string", ["id"])
    with pytest.raises(BadValue, match="map key") as exc_info:
        write_batch(
            destination,
            spark.range(2).selectExpr("id", "map(double('NaN'), id) AS bands"),
            mode,
        )
    assert exc_info.value.permanent


@pytest.mark.parametrize(
    ("error", "raised", "waits"),
    [
        (OSError(), RetryableFailure, [1, 2]),
        (MemoryError(), RetryableFailure, [1, 2]),
        (BadValue(), BadValue, []),
    ],
)
def test_retries_are_bounded_and_skip_permanent_failures(pauses, error, raised, waits):
    def load():
        raise error

    with pytest.raises(LandingError) as exc_info:
        with_retries(load, attempts=3)
    assert (exc_info.type, exc_info.value.permanent, pauses) == (
        raised,
        not waits,
        waits,
    )


def test_each_batch_is_acknowledged_once_despite_storage_failure(
    spark, tmp_path, monkeypatch, pauses
):
    def make_headers(*keys):
        return {"headers": [{"key": key} for key in keys]}

    overrides = {
        1: {"tracking_no": Decimal(2**63 - 1)},
        2: make_headers(None),
        3: {"tracking_no": Decimal(2**63)},
        4: make_headers("a", "a", None),
        5: make_headers(None),
        6: {"headers": [None]},
        9: {"rate_bands": [(1.0, 1), (NAN, 2)]} | make_headers(None),
    }
    data_dir = write_tables(
        tmp_path / "in",
        shipments=[{"shipment_id": n} | overrides.get(n, {}) for n in range(11)],
    )
    with pytest.raises(MissingDestination):
        acknowledged_load(spark, data_dir, tmp_path / "out")
    destination = Destination.create(
        spark, tmp_path / "out", shipment_schema(), ["shipment_id"]
    )

    original_publish = Folder.publish

    def fail_first_publish(*args):
        if not pauses:
            raise OSError("the store is away")
        return original_publish(*args)

    monkeypatch.setattr(Folder, "publish", fail_first_publish)
    expected = [
        (1, "committed", None, None, None, 2),
        (2, "permanent", "tracking_no", 3, "overflow", 0),
        (3, "permanent", "headers", 4, "repeated_key", 0),
        (4, "permanent", "headers", 6, "null_key", 0),
        (5, "permanent", "rate_bands", 9, "nonfinite_key", 0),
        (6, "committed", None, None, None, 1),
    ]
    for _ in range(2):
        assert_values(
            acknowledged_load(spark, data_dir, tmp_path / "out", size=2), expected
        )
        assert_values(destination.read().select("shipment_id"), [(0,), (1,), (10,)])
    assert pauses == [1]


def test_casts_durations_in_place_and_rejects_non_duration_paths(spark):
    interval_type = "interval day to second"
    duration = -timedelta(days=1, hours=2, minutes=3, seconds=4, microseconds=5)
    schema = f"wait {interval_type}, legs array<struct<took: {interval_type}>>, by_stop map<string, {interval_type}>"
    df = create_df(
        spark,
        schema,
        [
            (duration, [{"took": duration}, {}, None], [("a", timedelta(0))]),
            (None, None, None),
        ],
    )
    formats = {"wait": "text", "legs[].took": "micros"}
    with pytest.raises(UnloadableType, match="by_stop<item> is interval.*cast it"):
        landing_schema(cast_durations(df, formats).schema)
    result_df = json_text_columns(
        cast_durations(df, formats | {"by_stop<item>": "text"})
    )
    expected_row = (
        "-P1DT2H3M4.000005S",
        '[{"took":-93784000005},{"took":null},null]',
        '{"a":"P0DT0H0M0.000000S"}',
    )
    assert_values(result_df, [expected_row, (None, None, None)])
    with pytest.raises(SchemaMismatch, match="legs"):
        cast_durations(df, {"legs": "micros"})
