"""End-to-end tests for the CLI. The input records are synthetic."""

import json

import pytest

from skyledger.cli import main
from skyledger.datasets import AIRPORT, ROUTE
from skyledger.jobs import JOBS
from skyledger.plans import audits_sql, upserts_sql
from skyledger.sources.files import read_table
from tests.support import assert_matches_sql, rows, write_lines


@pytest.fixture
def skyledger(spark, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns its stdout lines."""

    def run_cli(*args) -> list[str]:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_load_replay_export_and_rollback(spark, skyledger, tmp_path):
    write_lines(
        tmp_path / "raw" / "airline" / "a.csv",
        "1,Air Nord,,AN,,,Norland,Y",
        "2,No Code,,,,,Sudia,Y",
    )
    table_args = ("airline", "--lake", tmp_path / "lake")

    (report,) = skyledger(
        "load", *table_args, "--raw", tmp_path / "raw", "--date", "2024-06-17"
    )
    assert (
        json.loads(report).items()
        >= {"good_rows": 1, "rejected_rows": 1, "gold_rows": 1}.items()
    )

    skyledger("replay", *table_args, "--require", "name", "country")
    skyledger("export", *table_args, "--changes-since", 1, "--to", tmp_path / "changes")
    changes = read_table(spark, str(tmp_path / "changes"))
    assert rows(changes.select("name", "load_date", "change")) == [
        ("No Code", "2024-06-17", "insert")
    ]

    skyledger("rollback", *table_args, "--version", 1)
    assert [
        json.loads(line)["rows"] for line in skyledger("versions", *table_args)
    ] == [1, 2, 1]
    skyledger("export", *table_args, "--format", "parquet", "--to", tmp_path / "all")
    assert rows(
        spark.read.parquet(str(tmp_path / "all")).select("airline_id", "alias")
    ) == [(1, "AN")]


def test_watch_loads_only_new_files(skyledger, tmp_path):
    table_args = (3, "--lake", tmp_path / "lake")
    for name in ("Hawk", "Owl"):
        write_lines(
            tmp_path / "raw" / "plane" / f"{name}.csv",
            "Name,IATA Code,ICAO Code",
            f"{name},X1,XX11",
        )
        for _ in range(2):
            skyledger("watch", *table_args, "--raw", tmp_path / "raw")
    assert [
        json.loads(line)["rows"] for line in skyledger("versions", *table_args)
    ] == [1, 2]


def test_report_uses_loaded_data(spark, skyledger, tmp_path):
    write_lines(
        tmp_path / "raw" / "route" / "a.csv",
        ROUTE.header,
        "AN,1,A,1,B,2,Y,0,",
        "AN,1,A,1,C,id?,,0,",
    )
    skyledger("load", "route", "--raw", tmp_path / "raw", "--lake", tmp_path / "lake")
    skyledger(
        "report",
        "airline_network_summary",
        "--lake",
        tmp_path / "lake",
        "--to",
        tmp_path / "out",
    )
    assert rows(read_table(spark, str(tmp_path / "out"))) == [
        ("AN", "2", "3", "1", "2", "A")
    ]


def test_lists_jobs_and_runs_job_by_name(spark, skyledger, sample_tables, tmp_path):
    assert [line.split()[0] for line in skyledger("jobs")] == list(JOBS)
    skyledger(
        "run",
        "quarantine_outcomes",
        "--archive",
        sample_tables,
        "--format",
        "parquet",
        "--to",
        tmp_path / "out",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        audits_sql.QUARANTINE_OUTCOMES,
        sample_tables,
    )


def test_restores_lake_to_point_in_time(
    spark, skyledger, sample_tables, lake, tmp_path
):
    job_args = (
        "run",
        "restore_airports_as_of",
        "--archive",
        sample_tables,
        "--lake",
        lake.root,
        "--to",
        tmp_path / "out",
    )
    for extra_args, expected_error in [
        ((), "needs moment"),
        (("--set", "day=2024-02-01"), "does not take day"),
    ]:
        with pytest.raises(SystemExit, match=expected_error):
            skyledger(*job_args, *extra_args)
    skyledger(*job_args, "--set", "moment=2024-02-15T12:00")
    expected_sql = upserts_sql.RESTORED_AIRPORT_GOLD_SQL.replace(
        "2024-04-01", "2024-02-15 12:00:00"
    )
    assert_matches_sql(
        lake.gold(AIRPORT).read().drop("record_id", "received_at"),
        expected_sql,
        sample_tables,
    )


def test_exposed_path_tracks_current_gold_across_loads_and_withdrawals(
    spark, skyledger, tmp_path
):
    table_args = ("plane", "--lake", tmp_path / "lake")
    (path,) = skyledger("expose", *table_args)
    for day, name in enumerate(["Hawk", "Owl"], start=1):
        write_lines(
            tmp_path / "raw" / "plane" / f"batch_date=2024-01-0{day}" / "a.csv",
            "header",
            f"{name},X1,XX11",
        )
        skyledger("load", *table_args, "--raw", tmp_path / "raw")
        assert spark.read.parquet(path).count() == day
    skyledger("rollback", *table_args, "--version", 1)
    skyledger("compact", *table_args)
    assert rows(spark.read.parquet(path).select("name")) == [("Hawk",)]
    (version,) = skyledger("withdraw", *table_args)
    skyledger("expire", *table_args, "--keep", 1)
    assert json.loads(version)["withdrawn"] == ["2024-01-01", "2024-01-02"]
    assert (skyledger("versions", *table_args), spark.read.parquet(path).count()) == (
        [version],
        0,
    )


@pytest.mark.parametrize("choice", ["5", "boat"])
def test_rejects_unknown_dataset(skyledger, capsys, tmp_path, choice):
    with pytest.raises(SystemExit) as exc_info:
        skyledger("load", choice, "--raw", tmp_path, "--lake", tmp_path / "lake")
    assert exc_info.value.code == 2
    assert "enter number between 1 - 4" in capsys.readouterr().err
    assert not (tmp_path / "lake").exists()


def test_missing_raw_directory_fails_without_writing(skyledger, tmp_path):
    with pytest.raises(SystemExit, match="skyledger: .*does not exist"):
        skyledger("load", "route", "--raw", tmp_path, "--lake", tmp_path / "lake")
    assert not (tmp_path / "lake").exists()
