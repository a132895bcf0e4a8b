import pytest

from quayside import Destination, UnloadableType
from quayside.operators.catalog import describe_tables
from quayside.plans.replication import replica_path, replicate_table, replicate_tables
from quayside.sources.tables import TABLE_KEY, declared_schema
from tests.support import assert_values, at, create_df, collect_tuples

# Maps each table name to its native column types and primary key.
CATALOG = {
    "keyed": ({"id": "INT64", "tags": "ARRAY<STRING>"}, ["id"]),
    "../plain": ({"id": "NUMERIC(5, 1)"}, []),
    "broken": ({"id": "DATE"}, []),
    "exotic": ({"id": "VECTOR"}, []),
    "unwanted": ({"id": "INT64"}, []),
}


def make_table_identifier(table_name: str) -> dict:
    return dict(zip(TABLE_KEY, ["shop", "sales", table_name]))


@pytest.fixture
def catalog(spark):
    tables, columns, keys = [], [], []
    for table_name, (column_types, primary_key) in CATALOG.items():
        tables.append(
            make_table_identifier(table_name)
            | {"table_type": "BASE TABLE", "created_at": at(0)}
        )
        for position, (column, native_type) in enumerate(column_types.items()):
            column_row = make_table_identifier(table_name) | {
                "column_name": column,
                "ordinal_position": position,
            }
            columns.append(
                column_row | {"data_type": native_type, "is_nullable": "YES"}
            )
            keys += (
                [
                    column_row
                    | {"constraint_name": "pk", "constraint_type": "PRIMARY KEY"}
                ]
                if column in primary_key
                else []
            )
    extracts = {
        "catalog_tables": tables,
        "catalog_columns": columns,
        "catalog_keys": keys,
    }
    return describe_tables(
        *[
            create_df(spark, declared_schema(name), rows)
            for name, rows in extracts.items()
        ]
    )


def test_replicates_each_table_with_its_own_schema_key_and_write_mode(
    spark, catalog, tmp_path
):
    def replicate(run_name: str, rows: list[tuple], table_names: list[str]):
        source_path = str(tmp_path / run_name)
        create_df(spark, "id int, tags array<string>", rows).write.parquet(source_path)
        selection_rows = [
            (*make_table_identifier(name).values(), source_path, None)
            for name in table_names
        ]
        selection_df = create_df(
            spark,
            ", ".join(
                f"{name} string" for name in [*TABLE_KEY, "source", "write_mode"]
            ),
            selection_rows,
        )
        report_df = replicate_tables(catalog, selection_df, tmp_path / "out")
        return {
            name: tuple(rest)
            for name, *rest in collect_tuples(
                report_df.select("table_name", "status", "problem")
            )
        }

    def read_replica(name: str):
        return Destination(
            spark,
            replica_path(
                str(tmp_path / "out"), list(make_table_identifier(name).values())
            ),
        ).read()

    report = replicate(
        "first",
        [(1, ["a"]), (2, None)],
        ["keyed", "../plain", "broken", "exotic", "absent"],
    )
    assert report.pop("broken")[0] == "failed"
    assert report == {
        "keyed": ("copied", None),
        "../plain": ("copied", None),
        "exotic": ("refused", "unmapped_type"),
        "absent": ("refused", "not_in_catalog"),
        "unwanted": ("not_selected", None),
    }
    replicate("second", [(2, ["b"])], ["keyed", "../plain"])
    assert replicate("third", [(2, ["b"])], ["keyed"])["keyed"] == ("unchanged", None)
    assert_values(read_replica("keyed"), [(1, '["a"]'), (2, '["b"]')])
    assert replicate("reverted", [(1, ["a"]), (2, None)], ["keyed"])["keyed"] == (
        "copied",
        None,
    )
    assert_values(read_replica("keyed"), [(1, '["a"]'), (2, None)])
    assert read_replica("../plain").dtypes == [("id", "decimal(5,1)")]
    assert_values(read_replica("../plain"), [(2,)])
    assert [path.name for path in (tmp_path / "out" / "shop").iterdir()] == ["sales"]


def test_replica_snapshot_records_primary_key(spark, tiny_dir, tmp_path):
    replicate_table(spark, tiny_dir, tmp_path)
    assert Destination(spark, tmp_path).snapshot().key == ["l_orderkey", "l_linenumber"]


def test_rejects_interval_column_before_creating_destination(spark, tmp_path):
    spark.sql("SELECT INTERVAL 1 DAY AS wait").write.parquet(
        str(tmp_path / "waits.parquet")
    )
    with pytest.raises(UnloadableType, match="wait"):
        replicate_table(spark, str(tmp_path), tmp_path / "out", table="waits", key="")
    assert not (tmp_path / "out").exists()
