"""Generate a small test archive that is far dirtier than real data. All data, including malformed lines, is synthetic.

Values are drawn from short lists to produce duplicate keys, conflicting updates and reverts to earlier states.
Every table is skewed, with one hot key holding about a third of its rows.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.datasets import DATASETS, Dataset
from skyledger.sources.archive import build_feed_schema

# Daylight saving time starts on 10 March in America and on 31 March in Europe.
BATCH_DATES = [
    date(2024, 1, 1),
    date(2024, 3, 9),
    date(2024, 3, 31),
    date(2024, 4, 1),
    date(2024, 6, 3),
    date(2024, 6, 24),
]

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "  ",
    "\\N",
    "\\n",
    "\t",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "#1",
    " ",
    "～",
]
CONTROL_CHAR_STRINGS = ["two\nlines", "carriage\r\nreturn\r", "nul\0,\0"]
NAMES = [
    "Air Nord",
    "air nord",
    " fly Über  Air ",
    "𝒱ia 𝒱era",
    "éa b",
    "tab\tsplit",
    "long " * 1200,
]
CODES = [
    "AA",
    "aa",
    "AA ",
    "A",
    "AAA",
    "B1",
    "C2",
    "D3",
    "E4",
    "F5",
    "𝒱",
    "～",
    "",
    "\\N",
    None,
]
IDS = [None, -1, -7, 0, 2**40, 2**63 - 1, *range(1, 40)]
HOT_KEYS = {
    "airline_id": 1,
    "airport_id": 1,
    "name": "Air Nord",
    "airline": "AA",
    "src_airport": "A",
    "dest_airport": "AA",
}
VALUES_BY_COLUMN = {
    "latitude": [
        None,
        0.0,
        0.004,
        10.0,
        10.005,
        89.999,
        90.0,
        -90.0,
        91.5,
        float("nan"),
    ],
    "longitude": [None, 0.0, 0.004, 179.999, -179.999, 180.0, -180.0, 20.0, 999.0],
    "altitude": [None, -12, 0, 2**31 - 1],
    "stops": [None, 0, 0, 1],
    "dst": [None, "E", "A", "S", "O", "Z", "N", "U", "e", "E ", "\\N"],
    "tz_database": [None, "\\N", "\\n", "", " ", "North/One", "South/Two"],
    "country": [
        None,
        "Norland",
        "Norland",
        "Norland",
        "norland ",
        "Sudia",
        "Estia, Union of",
        "\\N",
        "",
    ],
    "codeshare": [None, None, "Y", "y", ""],
    "active": [None, "Y", "Y", "N"],
    "equipment": [
        None,
        "",
        " ",
        "AA",
        "AA AA",
        " AA  B1 ",
        "\\N",
        "\\N C2",
        "aa\tB1",
        "ZZ " * 500 + "D3",
    ],
}
UNPARSEABLE_NUMBERS = ["\\N", "id?", "120 ft", "1-2", "0x", "--"]
EDGE_CASE_NUMBERS = [
    "35.5",
    "+7",
    "007",
    "1e3",
    ".5",
    "2147483648",
    "9223372036854775808",
    '"12"',
    '""',
]
JUNK_LINES = [
    "",
    "   ",
    "\t",
    " \t ",
    "-- transfer resumed --",
    "# note",
    '"one, quoted"',
]


def _generate_value(column: str, rng: random.Random, edge_case_strings: list):
    if column in VALUES_BY_COLUMN:
        return rng.choice(VALUES_BY_COLUMN[column])
    if column.endswith("_id"):
        return rng.choice(IDS)
    if column in ("name", "city"):
        return rng.choice(NAMES if rng.random() < 0.7 else edge_case_strings)
    return rng.choice(CODES if rng.random() < 0.9 else edge_case_strings)


def _generate_records(
    dataset: Dataset, count: int, rng: random.Random, edge_case_strings: list
) -> list[dict]:
    records = []
    for _ in range(count):
        record = {
            column: _generate_value(column, rng, edge_case_strings)
            for column in dataset.columns
        }
        if records and rng.random() < 0.4:
            changed_columns = rng.sample(dataset.attributes, rng.randrange(2))
            record = rng.choice(records) | {
                column: record[column] for column in changed_columns
            }
        elif rng.random() < 1 / 3:
            record |= {column: HOT_KEYS[column] for column in dataset.key}
        records.append(record)
    return records


def _generate_feed_table(dataset: Dataset, count: int, rng: random.Random) -> pa.Table:
    records = _generate_records(
        dataset, count, rng, EDGE_CASE_STRINGS + CONTROL_CHAR_STRINGS
    )
    for i, record in enumerate(records):
        record["batch_date"] = rng.choice(BATCH_DATES)
        if i < 3:
            record |= {dataset.required[0]: None, "batch_date": date(2024, 5, 6)}
        delay = timedelta(days=rng.choice([0, 0, 0, 1, 30]))
        if rng.random() < 0.9:
            delay += timedelta(microseconds=rng.randrange(4 * 3600 * 10**6))
        record["received_at"] = datetime.combine(record["batch_date"], time()) + delay
    records.sort(key=lambda record: record["received_at"])
    feed_records = [
        record | {"record_id": 2**33 + 7 * i} for i, record in enumerate(records)
    ]
    feed_records += rng.sample(feed_records, count // 10)
    return pa.Table.from_pylist(
        feed_records, to_arrow_schema(build_feed_schema(dataset))
    )


def _format_csv_field(value, rng: random.Random) -> str:
    if value is None:
        return rng.choice(["", '""'])
    if not isinstance(value, str):
        should_corrupt = rng.random() < 0.03
        return (
            rng.choice(UNPARSEABLE_NUMBERS + EDGE_CASE_NUMBERS)
            if should_corrupt
            else str(value).replace("nan", "NaN")
        )
    if "," in value or '"' in value or rng.random() < 0.5:
        return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
    return value


def _generate_lines_table(dataset: Dataset, count: int, rng: random.Random) -> pa.Table:
    lines_by_file = {}
    for record in _generate_records(dataset, count, rng, EDGE_CASE_STRINGS):
        fields = [_format_csv_field(value, rng) for value in record.values()]
        malformed_lines = [
            ",".join(fields[:-1]),
            ",".join([*fields, ""]),
            "," * (len(fields) - 1),
            *JUNK_LINES,
        ]
        line = rng.choice(malformed_lines) if rng.random() < 0.15 else ",".join(fields)
        headers = (
            [dataset.header, dataset.header.replace(",", ", "), "", line]
            if dataset.header
            else []
        )
        file_key = rng.choice(BATCH_DATES[-2:]), rng.randrange(3)
        lines_by_file.setdefault(
            file_key, rng.sample(headers, min(len(headers), 1))
        ).append(line)
    lines = [
        {
            "file_name": f"{dataset.name} {day}/{part}.csv",
            "batch_date": day,
            "line_no": line_no,
            "line_text": text,
        }
        for (day, part), file_lines in lines_by_file.items()
        for line_no, text in enumerate(file_lines, start=2 if part == 2 else 1)
    ]
    rng.shuffle(lines)
    schema = {
        "line_id": "int64",
        "file_name": "string",
        "batch_date": "date32",
        "line_no": "int64",
        "line_text": "string",
    }
    return pa.Table.from_pylist(
        [line | {"line_id": n} for n, line in enumerate(lines)], pa.schema(schema)
    )


def write_archive(output_dir: Path, rows_per_table: int, seed: int = 0) -> str:
    """Write all eight tables as Parquet and return the output directory."""
    rng = random.Random(seed)
    for dataset in DATASETS:
        pq.write_table(
            _generate_feed_table(dataset, rows_per_table, rng),
            output_dir / f"{dataset.name}_feed.parquet",
        )
        pq.write_table(
            _generate_lines_table(dataset, rows_per_table, rng),
            output_dir / f"{dataset.name}_csv.parquet",
        )
    return str(output_dir)
