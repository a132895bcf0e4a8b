import pytest

from quayside import Destination, cli
from tests.support import assert_values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_list_shows_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_accepts_job_parameters_and_saves_result(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "run",
            "read_page_offset",
            "--data",
            tiny_dir,
            "--set",
            "size=7",
            "--save",
            str(tmp_path / "page"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "page")).count() == 7


def test_load_job_writes_to_output_directory(spark, tiny_dir, tmp_path, capsys):
    cli.main(
        [
            "create",
            str(tmp_path),
            "--existing",
            f"{tiny_dir}/target_rows.parquet",
            "--key",
            "stream_id",
            "record_id",
        ]
    )
    cli.main(
        [
            "run",
            "append_load",
            "--data",
            tiny_dir,
            "--out",
            str(tmp_path),
            "--show",
            "1",
        ]
    )
    assert "record_id" in capsys.readouterr().out
    assert Destination(spark, tmp_path).snapshot().version == 2


@pytest.mark.parametrize(
    "arguments",
    [["no_such_job"], ["key_audit", "--out", "x"], ["scan_typed", "--set", "size"]],
)
def test_invalid_arguments_exit_with_error_message(tiny_dir, arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--data", tiny_dir])
    assert "error:" in capsys.readouterr().err


def test_describe_shows_job_parameters(capsys):
    cli.main(["describe", "read_page_offset"])
    assert "--set offset=... (default: 200)" in capsys.readouterr().out


def test_idempotent_file_load_then_compact_show_and_list_superseded(
    spark, tmp_path, capsys
):
    out_dir = str(tmp_path / "bills")
    source = tmp_path / "bills.csv"
    load_args = [
        "load",
        out_dir,
        str(source),
        "--mode",
        "upsert",
        "--run",
        "7",
        "--format",
        "csv",
        "--option",
        "header=true",
    ]
    cli.main(
        [
            "create",
            out_dir,
            "--schema",
            "id bigint not null, paid boolean",
            "--key",
            "id",
        ]
    )
    for csv_text in ["paid,id\nfalse,1\nfalse,2", "paid,id\nTRUE,2", "id,paid\n2,true"]:
        source.write_text(csv_text)
        cli.main(load_args)
    assert capsys.readouterr().out.splitlines() == ["landed", "landed", "landed before"]

    cli.main(["compact", out_dir])
    assert_values(Destination(spark, out_dir).read(), [(1, False), (2, True)])
    cli.main(["show", out_dir, "--version", "2"])
    assert "true" not in capsys.readouterr().out
    cli.main(["superseded", out_dir])
    assert "/rows/000000000002-" in capsys.readouterr().out


def test_load_to_missing_destination_exits_with_error_message(
    tiny_dir, tmp_path, capsys
):
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            [
                "load",
                str(tmp_path / "absent"),
                f"{tiny_dir}/orders.parquet",
                "--mode",
                "append",
                "--run",
                "7",
            ]
        )
    assert "MissingDestination" in capsys.readouterr().err
