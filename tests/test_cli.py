from lotledger.cli import main, discover_jobs
from lotledger.sources.tables import VersionedTable
from tests.support import (
    to_multiset,
    frame,
    make_message,
    payload,
    record,
    write_messages,
)


def build_path_args(base_dir) -> list[str]:
    return [
        f"--{name}={base_dir / name}"
        for name in ("topic", "staging", "target", "quarantine")
    ]


def test_table_lifecycle_from_adopt_to_export(spark, tmp_path, capsys):
    write_messages(
        tmp_path / "topic",
        [make_message(1, payload(title="New")), make_message(2, None)],
    )
    frame(spark, [record()]).write.parquet(str(tmp_path / "export"))
    target = VersionedTable(spark, str(tmp_path / "target"))

    assert main(["adopt", str(tmp_path / "target"), str(tmp_path / "export")]) == 0
    assert main(["sync", *build_path_args(tmp_path), "--strict"]) == 1
    assert "'artist-1': no_value" in capsys.readouterr().err
    assert main(["sync", *build_path_args(tmp_path)]) == 0
    assert to_multiset(target.read()) == to_multiset([record(title="New")])
    assert main(["rollback", str(tmp_path / "target"), "1"]) == 0
    assert to_multiset(target.read()) == to_multiset([record()])

    assert (
        main(
            ["export", str(tmp_path / "target"), str(tmp_path / "copy"), "--version=2"]
        )
        == 0
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "copy"))) == to_multiset(
        [record(title="New")]
    )
    capsys.readouterr()
    assert main(["unused", str(tmp_path / "target"), "--keep=1"]) == 0
    assert tuple(capsys.readouterr().out.splitlines()) == target.version(2).paths


def test_missing_path_reports_error_and_writes_nothing(spark, tmp_path, capsys):
    assert main(["export", str(tmp_path / "target"), str(tmp_path / "copy")]) == 1
    assert "no table" in capsys.readouterr().err
    assert main(["sync", *build_path_args(tmp_path)]) == 1
    assert str(tmp_path / "topic") in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_stream_rerun_skips_checkpointed_messages(spark, tmp_path):
    write_messages(
        tmp_path / "topic", [make_message(1, payload()), make_message(2, payload())]
    )
    for _ in range(2):
        assert (
            main(
                [
                    "stream",
                    *build_path_args(tmp_path),
                    f"--checkpoint={tmp_path / 'progress'}",
                ]
            )
            == 0
        )
    assert to_multiset(
        VersionedTable(spark, str(tmp_path / "target")).read()
    ) == to_multiset([record()] * 2)


def test_lists_and_runs_jobs_by_name(spark, odd_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    assert (
        main(["run", "priced_lot_share", odd_dir, f"--output={tmp_path / 'share'}"])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "share")).count() == 1
    assert main(["run", "no_such_job", odd_dir]) == 1
