"""Gold table writes are atomic, and upserts do not shuffle the existing data."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from skyledger.operators.merge import Precedence
from skyledger.sources import storage
from skyledger.sources.gold import (
    ConcurrentPublishError,
    ExpiredVersionError,
    GoldTable,
)
from tests.support import get_final_plan, rows

DAY_PRECEDENCE = Precedence(order=("day",))


@pytest.fixture
def gold(spark, tmp_path):
    return GoldTable(spark, str(tmp_path / "gold table"), ["id"])


@pytest.fixture
def delivery(spark):
    """Return a factory that builds a batch from a range of IDs, all with the same day."""
    return lambda start, end, day, splits=2: spark.range(
        start, end, 1, splits
    ).withColumn("day", F.lit(day))


def test_missing_or_empty_directory_is_not_a_table(gold, tmp_path):
    assert gold.current() is None
    (tmp_path / "gold table").mkdir()
    (tmp_path / "gold table" / "_SUCCESS").touch()
    assert gold.current() is None
    with pytest.raises(FileNotFoundError):
        gold.read()


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_reads_have_snapshot_isolation(gold, delivery, settings, adaptive):
    settings({"spark.sql.adaptive.enabled": adaptive})
    gold.upsert(delivery(0, 2, day=1), DAY_PRECEDENCE)
    snapshot_df = gold.read()
    gold.upsert(delivery(1, 3, day=2), DAY_PRECEDENCE)
    assert rows(snapshot_df) == rows(gold.read(1)) == [(0, 1), (1, 1)]
    assert rows(gold.read()) == [(0, 1), (1, 2), (2, 2)]
    assert [(version.number, version.rows) for version in gold.versions()] == [
        (1, 2),
        (2, 3),
    ]


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_failed_write_leaves_table_unchanged(gold, delivery, settings, adaptive):
    settings({"spark.sql.adaptive.enabled": adaptive})
    gold.upsert(delivery(0, 2, day=1), DAY_PRECEDENCE)
    failing_df = delivery(0, 100, day=2).withColumn(
        "day", F.when(F.col("id") == 99, F.raise_error("lost")).otherwise(2)
    )
    with pytest.raises(SparkRuntimeException):
        gold.replace_unmerged(failing_df)
    assert rows(gold.read()) == [(0, 1), (1, 1)]
    gold.upsert(delivery(1, 2, day=2), DAY_PRECEDENCE)
    assert rows(gold.read()) == [(0, 1), (1, 2)]


def test_second_publish_from_same_base_version_is_rejected(gold, delivery, monkeypatch):
    base_version = gold.upsert(delivery(0, 1, day=1), DAY_PRECEDENCE)
    gold.upsert(delivery(1, 2, day=2), DAY_PRECEDENCE)
    with monkeypatch.context() as patch:
        patch.setattr(gold, "current", lambda: base_version)
        with pytest.raises(ConcurrentPublishError):
            gold.upsert(delivery(2, 3, day=2), DAY_PRECEDENCE)
    assert rows(gold.read()) == [(0, 1), (1, 2)]


def test_upsert_converts_plain_parquet_to_versioned_table(spark, gold, delivery):
    spark.createDataFrame([(0, 1), (0, 2), (1, 1)], "id int, day int").write.parquet(
        gold.path
    )
    assert gold.read().count() == 3
    gold.upsert(delivery(1, 3, day=3), DAY_PRECEDENCE)
    assert rows(gold.read()) == [(0, 2), (1, 3), (2, 3)]
    assert gold.read().dtypes == [("id", "int"), ("day", "int")]
    gold.roll_back(0)
    assert rows(gold.read()) == [(0, 1), (0, 2), (1, 1)]


def test_upsert_shuffles_and_sorts_only_incoming_rows(gold, delivery):
    base_version = gold.upsert(delivery(0, 1000, day=1), DAY_PRECEDENCE)
    target_plan = get_final_plan(
        gold._merge(
            base_version,
            delivery(990, 1010, day=2),
            DAY_PRECEDENCE,
            base_version.buckets,
        )
    ).split("FileScan")[0]
    assert "FullOuter" in target_plan
    assert "Exchange" not in target_plan
    assert "Sort" not in target_plan


def test_bucket_count_scales_with_input(gold, delivery, tmp_path):
    small_version = gold.upsert(delivery(0, 100, day=1), DAY_PRECEDENCE)
    large_version = gold.upsert(delivery(50, 2000, day=2, splits=17), DAY_PRECEDENCE)
    assert large_version.buckets > 2 * small_version.buckets
    assert (
        len(list(Path(tmp_path, "gold table", large_version.folder).glob("*.parquet")))
        == large_version.buckets
    )
    assert rows(gold.read()) == [(key, 1 if key < 50 else 2) for key in range(2000)]


def test_rollback_is_zero_copy_and_later_upserts_use_restored_version(gold, delivery):
    good_version = gold.upsert(delivery(0, 2, day=1), DAY_PRECEDENCE)
    bad_version = gold.upsert(delivery(1, 3, day=9), DAY_PRECEDENCE)
    assert gold.roll_back(good_version.number).folder == good_version.folder
    changes_df = gold.changes_since(bad_version.number)
    assert rows(changes_df) == [(1, 1, "update"), (2, 9, "delete")]
    assert "Exchange" not in get_final_plan(changes_df)
    gold.upsert(delivery(1, 2, day=2), DAY_PRECEDENCE)
    assert rows(gold.read()) == [(0, 1), (1, 2)]


def test_rejects_unknown_and_unmerged_versions(gold, delivery):
    unmerged_version = gold.replace_unmerged(delivery(0, 2, day=1))
    with pytest.raises(FileNotFoundError, match="no version 7"):
        gold.roll_back(7)
    with pytest.raises(ValueError, match="unmerged"):
        gold.changes_since(unmerged_version.number)


def test_merge_key_must_match_bucket_columns(spark, gold, delivery):
    gold.upsert(delivery(0, 2, day=1), DAY_PRECEDENCE)
    with pytest.raises(ValueError, match="bucketed by"):
        GoldTable(spark, gold.path, ["id", "day"]).upsert(
            delivery(0, 2, day=1), DAY_PRECEDENCE
        )


def test_upsert_and_read_leave_no_catalog_tables(spark, gold, delivery):
    gold.upsert(delivery(0, 2, day=1), DAY_PRECEDENCE)
    gold.read()
    assert spark.catalog.listTables() == []


def get_data_size_bytes(tmp_path) -> int:
    return sum(
        path.stat().st_size for path in tmp_path.glob("gold table/data/*/*.parquet")
    )


def test_small_append_has_upsert_semantics_without_full_rewrite(
    gold, delivery, tmp_path
):
    gold.append(delivery(0, 200_000, day=2), DAY_PRECEDENCE)
    size_before = get_data_size_bytes(tmp_path)
    gold.append(delivery(199_999, 200_001, day=3), DAY_PRECEDENCE)
    gold.append(delivery(199_998, 200_002, day=1), DAY_PRECEDENCE)
    assert get_data_size_bytes(tmp_path) < 1.01 * size_before
    assert gold.read().count() == 200_002
    assert rows(gold.read().filter("id >= 199998")) == [
        (199_998, 2),
        (199_999, 3),
        (200_000, 3),
        (200_001, 1),
    ]


def test_delta_count_and_size_are_bounded_and_latest_write_wins_ties(
    gold, delivery, monkeypatch
):
    monkeypatch.setattr("skyledger.sources.gold.MAX_DELTAS", 2)
    expected = {}
    for run, (start, end) in enumerate([(0, 6), (0, 2), (1, 3), (2, 7), (6, 8)]):
        gold.append(
            delivery(start, end, day=1).withColumn("run", F.lit(-run)), DAY_PRECEDENCE
        )
        expected |= dict.fromkeys(range(start, end), -run)
        assert rows(gold.read().drop("day")) == sorted(expected.items())
    assert [len(version.deltas) for version in gold.versions()] == [0, 1, 2, 1, 0]


def test_expire_preserves_directories_referenced_by_retained_versions(
    gold, delivery, tmp_path
):
    def list_data_dirs() -> set[str]:
        return {f"data/{path.name}" for path in tmp_path.glob("gold table/data/*")}

    gold.upsert(delivery(0, 9, day=1), DAY_PRECEDENCE)
    gold.upsert(delivery(0, 8, day=2), DAY_PRECEDENCE)
    retained_version = gold.append(delivery(0, 1, day=3), DAY_PRECEDENCE)
    gold.append(delivery(1, 2, day=0), DAY_PRECEDENCE)
    compacted_version = gold.compact()
    Path(tmp_path, "gold table", "data", "00000006-under way").mkdir()
    for _ in range(2):
        assert (gold.compact(), gold.expire(keep=2)) == (compacted_version, [])
        assert list_data_dirs() == {
            retained_version.folder,
            *retained_version.deltas,
            compacted_version.folder,
            "data/00000006-under way",
        }
    assert (
        rows(gold.read(retained_version.number))
        == rows(gold.read())
        == [(0, 3), *((key, 2) for key in range(1, 8)), (8, 1)]
    )
    assert len(gold.read().inputFiles()) == 1
    for operation in (gold.read, gold.roll_back):
        with pytest.raises(ExpiredVersionError):
            operation(2)


def test_expire_reports_but_does_not_delete_directories_from_other_runs(
    gold, delivery, monkeypatch, tmp_path
):
    first_version = gold.upsert(delivery(0, 2, day=1), DAY_PRECEDENCE)
    monkeypatch.setattr(storage, "_own_folders", set())
    gold.upsert(delivery(0, 2, day=2), DAY_PRECEDENCE)
    assert gold.expire(keep=1) == [f"{gold.path}/{first_version.folder}"]
    assert Path(tmp_path, "gold table", first_version.folder).is_dir()


def test_failed_copy_leaves_fixed_path_unchanged_until_refresh(
    spark, gold, delivery, monkeypatch
):
    gold.upsert(delivery(0, 1, day=1), DAY_PRECEDENCE)
    path = gold.expose()
    with monkeypatch.context() as patch, pytest.raises(SparkRuntimeException):
        patch.setattr(
            gold,
            "_rows",
            lambda _: delivery(0, 1, day=1).filter(F.raise_error("lost").isNull()),
        )
        gold.replace(delivery(1, 2, day=2), DAY_PRECEDENCE)
    assert rows(spark.read.parquet(path)) == [(0, 1)]
    gold.refresh_fixed_path()
    assert rows(spark.read.parquet(path)) == [(1, 2)]
