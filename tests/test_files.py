"""Tests for reading raw files and round-tripping tables. The malformed lines are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from skyledger.datasets import AIRLINE, AIRPORT, PLANE, ROUTE
from skyledger.plans.file_loads import scan_route_csv
from skyledger.plans.file_loads_sql import UNVALIDATED_ROUTE_LINES_SQL
from skyledger.sources.archive import LINE_SCHEMA
from skyledger.sources.deliveries import (
    list_batches,
    read_batch,
    read_with_inferred_schema,
    write_deliveries,
)
from skyledger.sources.files import (
    UnsupportedFormatError,
    read_table,
    store_counted,
    write_table,
)
from tests.awkward_archive import CONTROL_CHAR_STRINGS, NAMES, EDGE_CASE_STRINGS
from tests.support import assert_same_rows, query_duckdb, rows, write_lines


def test_first_line_of_headerless_files_is_read_as_data(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv", '1,"Say \\"Hi\\", Air",\\N,"", x ,,Norland,Y', "", "   "
    )
    write_lines(tmp_path / "b.csv", "9223372036854775807,Second,,S2,,,Sudia,N")
    assert rows(read_batch(spark, str(tmp_path), AIRLINE).drop("load_date")) == [
        (1, 'Say "Hi", Air', "\\N", None, " x ", None, "Norland", "Y", None),
        (2**63 - 1, "Second", None, "S2", None, None, "Sudia", "N", None),
    ]


def test_skips_headers_regardless_of_content(spark, tmp_path):
    write_lines(tmp_path / "a.csv", PLANE.header, "Hawk 1,H1,HWK1")
    write_lines(tmp_path / "b.csv", " Name , Code", "Hawk 2,H2,HWK2")
    planes = read_batch(spark, str(tmp_path), PLANE)
    assert rows(planes.select("name", "iata_code", "icao_code")) == [
        ("Hawk 1", "H1", "HWK1"),
        ("Hawk 2", "H2", "HWK2"),
    ]


def test_preserves_malformed_lines_under_column_pruning(spark, tmp_path):
    malformed = [
        "1,short",
        "1,a,b,c,d,e,f,g,",
        "id?,a,b,c,d,e,f,g",
        "1.5,a,b,c,d,e,f,g",
        "# note",
        " \t",
        "," * 600_000,
    ]
    input_dir = write_lines(tmp_path / "a.csv", *malformed)
    assert_same_rows(
        read_batch(spark, input_dir, AIRLINE).select("raw_line"),
        [(line,) for line in malformed],
    )


def test_preserves_malformed_lines_in_files_with_headers(spark, tmp_path):
    malformed = ['"a",' * 600_000, '"open, quote', "\t", " \0 x ", "#", '""', "\\"]
    input_dir = write_lines(tmp_path / "a.csv", PLANE.header, *malformed)
    assert_same_rows(
        read_batch(spark, input_dir, PLANE).select("raw_line"),
        [(line,) for line in malformed],
    )


def test_numeric_columns_accept_only_decimal_literals(spark, tmp_path):
    valid = {"1.5": 1.5, '"-.5"': -0.5, "+1e1": 10.0}
    invalid = ["12d", "5F", "0x1p3", " 1.5", "1.5 ", "NaN", "Inf"]
    lines = {
        latitude: f"1,a,b,c,,,{latitude},2,3,,,,," for latitude in (*valid, *invalid)
    }
    airports = read_batch(
        spark, write_lines(tmp_path / "a.csv", *lines.values()), AIRPORT
    )
    expected = [
        (valid.get(text), None if text in valid else line)
        for text, line in lines.items()
    ]
    assert_same_rows(airports.select("latitude", "raw_line"), expected)


def test_load_date_uses_argument_then_partition_date_then_today(spark, tmp_path):
    write_lines(tmp_path / "batch_date=2024-06-17" / "a.csv", "1,a,,b,,,c,")
    write_lines(tmp_path / "loose" / "a.csv", "2,a,,b,,,c,")

    def read_load_dates(load_date: date | None) -> list[tuple]:
        return rows(
            read_batch(spark, str(tmp_path), AIRLINE, load_date).select(
                "airline_id", "load_date"
            )
        )

    assert read_load_dates(None) == [(1, date(2024, 6, 17)), (2, date.today())]
    assert read_load_dates(date(2020, 2, 2)) == [
        (1, date(2020, 2, 2)),
        (2, date(2020, 2, 2)),
    ]


def test_restores_archived_lines_verbatim_into_date_partitions(spark, tmp_path):
    texts = ['"a,b",c', " padded ", 'stray " quote', "# note", "back\\slash", "𝒱"]
    batch_dates = [date(2024, 6, 17), date(2024, 6, 24)]
    lines = [
        (i, "a.csv", day, i, text)
        for day in batch_dates
        for i, text in enumerate(["old", *texts], 1)
    ]
    write_deliveries(
        spark.createDataFrame(lines, LINE_SCHEMA).coalesce(1), str(tmp_path), PLANE
    )
    assert list(list_batches(spark, str(tmp_path))) == batch_dates
    (restored_file,) = (tmp_path / "batch_date=2024-06-24").glob("*.csv")
    header, *records = restored_file.read_text(encoding="utf-8").splitlines()
    assert (header, sorted(records)) == (PLANE.header, sorted(texts))


def test_infers_types_and_names_columns_by_header_or_position(spark, tmp_path):
    header_dir = write_lines(
        tmp_path / "headed" / "a.csv", "Name,IATA Code,Seats", "Hawk,H1,120"
    )
    planes = read_with_inferred_schema(
        spark,
        header_dir,
        renames={"Name": "name", "IATA Code": "iata_code", "Absent": "x"},
    )
    assert planes.dtypes == [
        ("name", "string"),
        ("iata_code", "string"),
        ("Seats", "int"),
        ("raw_line", "string"),
    ]

    headerless_dir = write_lines(
        tmp_path / "bare" / "a.csv",
        "1,2.5,true,2024-06-17",
        "4294967296,,,",
        "a,b,c,d,e",
        "short",
    )
    points = read_with_inferred_schema(
        spark, headerless_dir, names=["id", "latitude", "open", "since"]
    )
    assert [dtype for _, dtype in points.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "date",
        "string",
    ]
    malformed = [(None, None, None, None, line) for line in ("a,b,c,d,e", "short")]
    assert rows(points) == [
        *malformed,
        (1, 2.5, True, date(2024, 6, 17), None),
        (2**32, None, None, None, None),
    ]


def test_route_scan_preserves_every_record(spark, sample_tables):
    routes = scan_route_csv(spark, sample_tables)
    expected = query_duckdb(sample_tables, UNVALIDATED_ROUTE_LINES_SQL)
    assert routes.columns == [*ROUTE.columns, "raw_line"]
    assert_same_rows(
        routes.select([routes[name].cast("string") for name in routes.columns]),
        expected,
    )


def test_route_scan_infers_types_from_well_formed_lines(spark, tmp_path):
    texts = [
        ROUTE.header,
        "2B,410,AER,4294967296,KZN,\\N,,0,CR2",
        "2B,x,AER,x,KZN,x,,x,CR2,surplus",
    ]
    lines = [
        (i, "a.csv", date(2024, 6, 17), i, text) for i, text in enumerate(texts, 1)
    ]
    spark.createDataFrame(lines, LINE_SCHEMA).write.parquet(
        f"{tmp_path}/route_csv.parquet"
    )
    routes = scan_route_csv(spark, str(tmp_path))
    numeric_types = {name: dtype for name, dtype in routes.dtypes if dtype != "string"}
    assert numeric_types == {
        "airline_id": "int",
        "src_airport_id": "bigint",
        "stops": "int",
    }
    assert rows(routes.select("airline_id", "raw_line")) == [
        (None, texts[2]),
        (410, None),
    ]


def test_route_scan_returns_no_rows_for_empty_archive(spark, empty_tables):
    assert scan_route_csv(spark, empty_tables).isEmpty()


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_values_round_trip_through_storage(spark, tmp_path, file_format):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    values = [
        (text, dst_gap_timestamp, 0.1 + 0.2, text)
        for text in ["first", *EDGE_CASE_STRINGS, *CONTROL_CHAR_STRINGS, *NAMES]
    ]
    values.append((None, None, None, None))
    df = spark.createDataFrame(
        values, "first string, moment timestamp_ntz, number double, last string"
    )
    stored_df, row_count = store_counted(df, str(tmp_path / "out"), file_format)
    assert row_count == len(values)
    assert rows(stored_df) == rows(df)


def test_write_defaults_to_overwrite_and_csv_with_header(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path / "out"))
    write_table(spark.range(7, 9, 1, 2), str(tmp_path / "out"))
    assert sorted(path.read_text() for path in (tmp_path / "out").glob("*.csv")) == [
        "id\n7\n",
        "id\n8\n",
    ]


def test_rejected_write_leaves_existing_data_unchanged(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    write_table(spark.range(1), output_dir)
    with pytest.raises(AnalysisException):
        write_table(spark.range(5), output_dir, mode="error")
    with pytest.raises(UnsupportedFormatError):
        write_table(spark.range(5), output_dir, file_format="json")
    assert rows(read_table(spark, output_dir)) == [("0",)]
