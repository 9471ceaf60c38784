"""End-to-end tests for CSV loads and their output in each layer. All test data is synthetic."""

from datetime import date
from pathlib import Path

import pytest

from skyledger.datasets import AIRLINE, AIRPORT, PLANE, ROUTE, ROUTE_AS_STRINGS
from skyledger.plans import loading
from skyledger.plans.file_loads import load_chosen_dataset
from skyledger.plans.loading import (
    LoadReport,
    build_load_date_precedence,
    load,
    load_dataset_by_choice,
    load_batches,
    load_folder,
    load_pending_batches,
    replay_quarantine,
)
from skyledger.sources.files import read_table
from tests.support import (
    SimulatedCrash,
    get_final_plan,
    simulate_crash_before_publish,
    rows,
    write_lines,
)

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 8)
FIRST_CARRIER_BATCH = (
    "1,Private flight,\\N,PF,N/A,,Ruritania,Y",
    '2,135 Airways,\\N,"",GNL,GENERAL,Norland,N',
    "3,Air Nord,\\N,AN,ANR,AIRNORD,Norland,Y",
    "-1,Unknown,\\N,-,N/A,\\N,\\N,Y",
    ",No Id,\\N,NI,NID,NOID,Norland,Y",
    "5,A  B,old,\\N,ABB,AB,Sudia,Y",
    "-- transfer resumed --",
)
SECOND_CARRIER_BATCH = (
    "3,Aero Nord Regional,\\N,AN,,,Norland,N",
    "6,New Air,\\N,NA,NEW,NEWAIR,Estia,Y",
    "5,,\\N,AB,,,Sudia,Y",
)
EXPECTED_GOLD_AFTER_BOTH_BATCHES = [
    (1, "Pf", FIRST),
    (3, "ANR", SECOND),
    (5, "AB", FIRST),
    (6, "NA", SECOND),
]


@pytest.fixture
def first(tmp_path):
    return write_lines(
        tmp_path / "raw" / "airline" / f"batch_date={FIRST}" / "a.csv",
        *FIRST_CARRIER_BATCH,
    )


@pytest.fixture
def second(tmp_path):
    return write_lines(
        tmp_path / "raw" / "airline" / f"batch_date={SECOND}" / "a.csv",
        *SECOND_CARRIER_BATCH,
    )


@pytest.fixture
def raw(tmp_path, first, second):
    return str(tmp_path / "raw")


def read_gold_carriers(lake) -> list[tuple]:
    return rows(lake.gold(AIRLINE).read().select("airline_id", "alias", "load_date"))


def read_reject_reasons(lake) -> list[str]:
    return sorted(
        row.reject_reason
        for row in read_table(lake.spark, lake.quarantine(AIRLINE)).collect()
    )


def test_every_record_is_written_to_silver_or_quarantine(spark, lake, first):
    result = load_folder(first, AIRLINE, lake, FIRST)
    assert (result.good_rows, result.rejected_rows) == (3, 4)
    assert read_gold_carriers(lake) == [
        (1, "Pf", FIRST),
        (3, "AN", FIRST),
        (5, "AB", FIRST),
    ]
    assert rows(spark.read.parquet(lake.silver(AIRLINE))) == rows(
        lake.gold(AIRLINE).read()
    )
    assert read_reject_reasons(lake) == [
        "malformed",
        "negative_key",
        "null_key",
        "null_required",
    ]


def test_later_batch_upserts_gold_and_overwrites_other_layers(spark, lake, raw):
    assert load_dataset_by_choice(spark, 2, raw, lake.root) == LoadReport(
        "airline", good_rows=5, rejected_rows=5, gold_rows=4
    )
    assert read_gold_carriers(lake) == EXPECTED_GOLD_AFTER_BOTH_BATCHES
    assert rows(spark.read.parquet(lake.silver(AIRLINE)).select("airline_id")) == [
        (3,),
        (6,),
    ]
    assert read_reject_reasons(lake) == ["null_required"]
    assert {folder.name for folder in Path(lake.root).glob("*/*")} == {"airline"}


def test_late_arriving_batch_only_inserts_missing_keys(lake, raw, first):
    assert load_batches(f"{raw}/airline", AIRLINE, lake, since=SECOND).gold_rows == 2
    load_folder(first, AIRLINE, lake, FIRST)
    assert read_gold_carriers(lake) == EXPECTED_GOLD_AFTER_BOTH_BATCHES


def test_later_same_day_load_takes_precedence_and_is_idempotent(lake, first, second):
    load_folder(first, AIRLINE, lake, FIRST)
    for _ in range(2):
        load_folder(second, AIRLINE, lake, FIRST)
        assert read_gold_carriers(lake) == [
            (key, alias, FIRST) for key, alias, _ in EXPECTED_GOLD_AFTER_BOTH_BATCHES
        ]


def test_load_without_valid_records_rewrites_gold_only_for_new_column(
    lake, first, tmp_path
):
    load_folder(first, AIRLINE, lake, FIRST)
    gold = lake.gold(AIRLINE)
    load_folder(
        write_lines(tmp_path / "a" / "a.csv", "-- transfer failed --"),
        AIRLINE,
        lake,
        SECOND,
    )
    assert gold.current().number == 1
    load(
        gold.read().limit(0).selectExpr("*", "name AS motto"),
        AIRLINE,
        lake,
        build_load_date_precedence(AIRLINE),
    )
    assert rows(gold.read().select("airline_id", "motto")) == [
        (1, None),
        (3, None),
        (5, None),
    ]


def test_interrupted_load_recovers_on_retry(lake, first, second):
    load_folder(first, AIRLINE, lake, FIRST)
    rows_before = read_gold_carriers(lake)
    with simulate_crash_before_publish(), pytest.raises(SimulatedCrash):
        load_folder(second, AIRLINE, lake, SECOND)
    assert read_gold_carriers(lake) == rows_before
    load_folder(second, AIRLINE, lake, SECOND)
    assert read_gold_carriers(lake) == EXPECTED_GOLD_AFTER_BOTH_BATCHES
    assert read_reject_reasons(lake) == ["null_required"]


def test_interrupted_quarantine_replay_loses_no_records(lake, first):
    load_folder(first, AIRLINE, lake, FIRST)
    relaxed_dataset = AIRLINE.requiring("name", "country")
    with simulate_crash_before_publish(), pytest.raises(SimulatedCrash):
        replay_quarantine(
            relaxed_dataset, lake, build_load_date_precedence(relaxed_dataset)
        )
    replay_quarantine(
        relaxed_dataset, lake, build_load_date_precedence(relaxed_dataset)
    )
    assert read_gold_carriers(lake) == [
        (1, "Pf", FIRST),
        (2, "1A", FIRST),
        (3, "AN", FIRST),
        (5, "AB", FIRST),
    ]
    assert read_reject_reasons(lake) == ["malformed", "negative_key", "null_key"]


def test_load_between_interrupted_replay_and_retry_loses_no_records(
    lake, first, tmp_path
):
    load_folder(first, AIRLINE, lake, FIRST)
    relaxed_dataset = AIRLINE.requiring("name", "country")
    with simulate_crash_before_publish(), pytest.raises(SimulatedCrash):
        replay_quarantine(
            relaxed_dataset, lake, build_load_date_precedence(relaxed_dataset)
        )
    load_folder(
        write_lines(tmp_path / "a" / "a.csv", "7,No Code,,,,,Estia,Y"),
        AIRLINE,
        lake,
        SECOND,
    )
    for _ in range(2):
        replay_quarantine(
            relaxed_dataset, lake, build_load_date_precedence(relaxed_dataset)
        )
        assert [key for key, *_ in read_gold_carriers(lake)] == [1, 2, 3, 5, 7]
        assert read_reject_reasons(lake) == ["malformed", "negative_key", "null_key"]
    assert lake.gold(AIRLINE).read().columns == [*AIRLINE.columns, "load_date"]


def test_loads_only_pending_batches_and_skips_rolled_back_batch(lake, raw):
    def load_pending(**options) -> tuple[list[str], int]:
        reports = load_pending_batches(f"{raw}/airline", AIRLINE, lake, **options)
        return [report.action for report in reports], lake.gold(
            AIRLINE
        ).current().number

    assert load_pending() == (["loaded", "loaded"], 2)
    paths_before = set(Path(lake.root).rglob("*"))
    assert load_pending() == (["skipped", "skipped"], 2)
    assert set(Path(lake.root).rglob("*")) == paths_before
    lake.gold(AIRLINE).roll_back(1)
    write_lines(
        Path(raw, "airline", "batch_date=2024-01-15", "a.csv"), "-- transfer failed --"
    )
    assert load_pending() == (["skipped", "withdrawn", "loaded"], 4)
    assert load_pending() == (["skipped", "withdrawn", "skipped"], 4)
    assert {load_date for *_, load_date in read_gold_carriers(lake)} == {FIRST}
    assert load_pending(since=SECOND, reload=True) == (
        ["skipped", "loaded", "loaded"],
        6,
    )
    assert read_gold_carriers(lake) == EXPECTED_GOLD_AFTER_BOTH_BATCHES


def test_undated_folder_is_reloaded_only_when_files_change(lake, tmp_path):
    folder = write_lines(tmp_path / "a" / "a.csv", *FIRST_CARRIER_BATCH)
    assert [
        load_batches(folder, AIRLINE, lake, load_date=FIRST).good_rows for _ in range(2)
    ] == [3, 0]
    write_lines(tmp_path / "a" / "a.csv", *SECOND_CARRIER_BATCH)
    load_batches(folder, AIRLINE, lake, load_date=FIRST)
    assert read_gold_carriers(lake) == [
        (key, alias, FIRST) for key, alias, _ in EXPECTED_GOLD_AFTER_BOTH_BATCHES
    ]


@pytest.mark.parametrize(
    ("dataset", "scans"), [(AIRLINE, 1), (PLANE, 2)], ids=["headerless", "headed"]
)
def test_silver_and_quarantine_share_at_most_two_raw_file_scans(
    lake, first, monkeypatch, dataset, scans
):
    def assert_scan_counts(layer_dfs, *_):
        for df in layer_dfs:
            plan = get_final_plan(df)
            assert (plan.count("InMemoryTableScan"), plan.count("FileScan")) == (
                1,
                scans,
            )
        raise SimulatedCrash

    monkeypatch.setattr(loading, "write_layers", assert_scan_counts)
    with pytest.raises(SimulatedCrash):
        load_folder(first, dataset, lake)


@pytest.mark.parametrize(
    ("files_first", "expected"),
    [
        (True, [("A", "\\N"), ("B", "id?"), ("C", "7"), ("D", "4")]),
        (False, [("A", None), ("C", 7), ("D", 4)]),
    ],
)
def test_gold_preserves_column_types_across_file_and_feed_loads(
    spark, lake, tmp_path, files_first, expected
):
    lines = ("2B,\\N,A,,X,,,0,", "2B,id?,B,,X,,,0,", "2B,7,C,,X,,,0,")
    feed_df = spark.createDataFrame(
        [("2B", 4, "D", 1, "X", 2, None, 0, None)], ROUTE.schema
    )
    loaders = [
        lambda: load(
            feed_df.selectExpr("*", f"DATE '{FIRST}' AS load_date"),
            ROUTE,
            lake,
            build_load_date_precedence(ROUTE),
        ),
        lambda: load_folder(
            write_lines(tmp_path / "a" / "a.csv", ROUTE.header, *lines),
            ROUTE_AS_STRINGS,
            lake,
        ),
    ]
    results = [loader() for loader in (reversed(loaders) if files_first else loaders)]
    assert rows(lake.gold(ROUTE).read().select("src_airport", "airline_id")) == expected
    assert sum(result.rejected_rows for result in results) == 4 - len(expected)


def test_each_file_is_parsed_using_its_own_header(lake, tmp_path):
    dataset = PLANE.named_by_header()
    reordered_header = " icao code ,Seats `max.`,NAME,IATA Code"
    folder = write_lines(
        tmp_path / "a" / "a [1] 5%.csv", reordered_header, "H7,9,Hawk,73X", "x,y"
    )
    write_lines(
        tmp_path / "a" / "b.csv",
        "name,iata_code,icao_code,name,load_date",
        "Owl,O1,OW,Eule,never",
    )
    write_lines(tmp_path / "a" / "c.csv", "Name,IATA Code", "Kite,K1")
    result = load_folder(folder, dataset, lake, FIRST)
    assert rows(result.rejected["name", "raw_line"]) == [(None, "x,y"), ("Kite", None)]
    load_folder(
        write_lines(tmp_path / "b" / "a.csv", PLANE.header, "Tern,T1,TE"),
        dataset,
        lake,
        SECOND,
    )
    gold_df = lake.gold(PLANE).read().drop("load_date")
    assert gold_df.columns == [*PLANE.columns, "load_date_5", "name_4", "seats `max.`"]
    assert rows(gold_df) == [
        ("Hawk", "73X", "H7", None, None, "9"),
        ("Owl", "O1", "OW", "never", "Eule", None),
        ("Tern", "T1", "TE", None, None, None),
    ]


def test_quarantine_replay_matches_load_with_relaxed_rules(lake, tmp_path):
    lines = (
        "1,Zed,,ZZ,,,Norland,Y",
        "1,Able,,,,,Norland,Y",
        "2,Able,,AA,,,Norland,Y",
        "2,Zed,,,,,Norland,Y",
    )
    load_folder(write_lines(tmp_path / "a" / "a.csv", *lines), AIRLINE, lake, FIRST)
    relaxed_dataset = AIRLINE.requiring("name", "country")
    replay_quarantine(
        relaxed_dataset, lake, build_load_date_precedence(relaxed_dataset)
    )
    assert read_gold_carriers(lake) == [(1, "Z", FIRST), (2, "Z", FIRST)]


def test_file_outside_date_partitions_raises_error(spark, lake, raw):
    write_lines(Path(raw, "airline", "forgotten.csv"), *SECOND_CARRIER_BATCH)
    with pytest.raises(ValueError, match="forgotten.csv"):
        load_dataset_by_choice(spark, 2, raw, lake.root)
    assert not Path(lake.root).exists()


def test_unmerged_initial_load_keeps_duplicate_keys_until_next_load(lake, tmp_path):
    header = ROUTE_AS_STRINGS.header
    initial_batch_dir = write_lines(
        tmp_path / "a" / "a.csv",
        header,
        "2B,,AER,,KZN,,,0,",
        "2B,,AER,,KZN,,,1,",
        "2B,,,,KZN,,,0,",
    )
    next_batch_dir = write_lines(
        tmp_path / "b" / "a.csv", header, "2B,id?,KZN,,AER,,,0,"
    )
    gold = lake.gold(ROUTE_AS_STRINGS)
    load_folder(
        initial_batch_dir, ROUTE_AS_STRINGS, lake, FIRST, merge_first_load=False
    )
    assert rows(gold.read().select("src_airport", "stops")) == [
        ("AER", "0"),
        ("AER", "1"),
    ]
    load_folder(next_batch_dir, ROUTE_AS_STRINGS, lake, SECOND, merge_first_load=False)
    assert rows(gold.read().select("src_airport", "stops")) == [
        ("AER", "1"),
        ("KZN", "0"),
    ]


def test_undated_folder_defaults_to_today_and_keeps_max_row_per_key(lake, tmp_path):
    folder = write_lines(
        tmp_path / "a" / "a.csv",
        PLANE.header,
        "Hawk,73X,H7",
        "Hawk,737,H7",
        "Owl,\\N,O1",
        "Kite,K1,",
    )
    load_batches(folder, PLANE, lake)
    assert rows(lake.gold(PLANE).read()) == [
        ("Hawk", "73X", "H7", date.today()),
        ("Owl", "\\N", "O1", date.today()),
    ]


def test_decoding_and_defaults_apply_only_to_valid_airports(lake, tmp_path):
    line = (
        '"Zed Field","Zed","Norland",ZED,ZEDD,-5.8,144.2,10,10,E,\\N,airport,registry'
    )
    result = load_folder(
        write_lines(tmp_path / "a" / "a.csv", f"4,{line}", f"-4,{line}"), AIRPORT, lake
    )
    assert rows(lake.gold(AIRPORT).read().select("latitude", "dst", "tz_database")) == [
        (-5.8, "Europe", "IST")
    ]
    assert rows(result.rejected.select("latitude", "dst", "tz_database")) == [
        (-5.8, "E", "\\N")
    ]


@pytest.mark.parametrize("choice", [0, 5, -1])
def test_invalid_choice_writes_nothing(spark, lake, raw, choice):
    assert load_dataset_by_choice(spark, choice, raw, lake.root) == LoadReport(
        message="enter number between 1 - 4"
    )
    assert not Path(lake.root).exists()


def test_report_preserves_columns_when_all_choices_are_invalid(spark, empty_tables):
    report_df = load_chosen_dataset(spark, empty_tables, choices=(9, 9))
    assert rows(report_df) == [
        (9, None, None, None, None, "enter number between 1 - 4")
    ]
