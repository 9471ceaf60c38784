"""Source dataset definitions: the schema, primary key and business rules of each dataset."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from skyledger.functions.text import decode, default_if_missing, initials

# Maps the source's daylight saving time (DST) codes to regions.
DST_REGIONS = {
    "E": "Europe",
    "A": "US/Canada",
    "S": "South America",
    "O": "Australia",
    "Z": "New Zealand",
}
# Defaults for airports with no recognized DST code or no time zone name.
UNKNOWN_DST_REGION = "Unknown"
DEFAULT_TIME_ZONE = "IST"

# Lineage columns added at ingestion. They track when and how a record arrived and hold no business data.
LINEAGE_TYPES = {
    "record_id": "bigint",
    "batch_date": "date",
    "received_at": "timestamp_ntz",
    "load_date": "date",
}


@dataclass(frozen=True)
class Dataset:
    """Schema and load configuration for one dataset.

    Attributes:
        name: the dataset's directory name in every layer.
        schema: the source schema, in file column order.
        key: the primary key columns; gold holds one row per key.
        required: non-nullable columns; a record with a null in any of them is rejected.
        id_column: the id column; a record with a null or negative id is rejected.
        header: the header line of a source file, or None if the files have no header.
        by_header: whether to map fields by each file's header instead of by position.
        derived: returns the derived column expressions for valid records, keyed by column name.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    id_column: str | None = None
    header: str | None = None
    by_header: bool = False
    derived: Callable[[], dict[str, Column]] = dict

    def __post_init__(self) -> None:
        unknown_columns = {*self.key, *self.required, self.id_column} - {
            None,
            *self.columns,
        }
        if unknown_columns:
            raise ValueError(
                f"dataset {self.name} has no column {', '.join(sorted(unknown_columns))}"
            )

    @property
    def columns(self) -> list[str]:
        """The source column names."""
        return self.schema.fieldNames()

    @property
    def attributes(self) -> list[str]:
        """The names of the non-key source columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def text_columns(self) -> list[str]:
        """The names of the string-typed source columns."""
        return [field.name for field in self.schema if field.dataType == StringType()]

    def requiring(self, *columns: str) -> "Dataset":
        """Return a copy with the required columns replaced by ``columns``."""
        return replace(self, required=columns)

    def named_by_header(self) -> "Dataset":
        """Return a copy that maps fields by header, allowing reordered, missing or extra columns."""
        return replace(self, by_header=True)


def _build_schema(names: str, **type_overrides: DataType) -> StructType:
    return StructType(
        [
            StructField(name, type_overrides.get(name, StringType()))
            for name in names.split()
        ]
    )


AIRLINE = Dataset(
    name="airline",
    schema=_build_schema(
        "airline_id name alias iata icao callsign country active", airline_id=LongType()
    ),
    key=("airline_id",),
    required=("name", "iata", "country"),
    id_column="airline_id",
    derived=lambda: {"alias": initials(F.col("name"))},
)

AIRPORT = Dataset(
    name="airport",
    schema=_build_schema(
        "airport_id name city country iata icao latitude longitude altitude timezone dst tz_database type source",
        airport_id=LongType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        altitude=IntegerType(),
    ),
    key=("airport_id",),
    required=("name", "city", "country"),
    id_column="airport_id",
    derived=lambda: {
        "dst": decode(F.col("dst"), DST_REGIONS, UNKNOWN_DST_REGION),
        "tz_database": default_if_missing(F.col("tz_database"), DEFAULT_TIME_ZONE),
    },
)

PLANE = Dataset(
    name="plane",
    schema=_build_schema("name iata_code icao_code"),
    key=("name",),
    required=("name", "iata_code", "icao_code"),
    header="Name,IATA Code,ICAO Code",
)

_ROUTE_FIELDS = "airline airline_id src_airport src_airport_id dest_airport dest_airport_id codeshare stops equipment"

ROUTE = Dataset(
    name="route",
    schema=_build_schema(
        _ROUTE_FIELDS,
        airline_id=LongType(),
        src_airport_id=LongType(),
        dest_airport_id=LongType(),
        stops=IntegerType(),
    ),
    key=("airline", "src_airport", "dest_airport"),
    required=("airline", "src_airport", "dest_airport"),
    header=_ROUTE_FIELDS.replace(" ", ","),
)

# Route files are loaded as strings: no rule uses the numeric columns, and a malformed id should not reject a route.
ROUTE_AS_STRINGS = replace(ROUTE, schema=_build_schema(_ROUTE_FIELDS))

DATASETS = (AIRLINE, AIRPORT, PLANE, ROUTE)
