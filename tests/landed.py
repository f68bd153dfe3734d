"""Builders for landed test tables. All states, names and storms are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.sources.landing import LANDED_SCHEMAS

STATES = [
    ("AA", "Upper Ash", "Ash."),
    ("BB", "Birch", "Bir."),
    ("CC", "Cedar Coast", "Ced."),
]

START_TIME = datetime(2001, 8, 1)


def write_landed(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all landed tables. Omitted tables are empty, but `state_list` defaults to `STATES`."""
    tables.setdefault("state_list", STATES)
    for name, ddl in LANDED_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def at_hour(hour: float) -> datetime:
    """Return the timestamp `hour` hours after `START_TIME`."""
    return START_TIME + timedelta(hours=hour)


def make_name_line(
    name: str, year: int, count: int, state: str = "AA", gender: str = "F"
) -> tuple:
    """Build a valid `name_lines` row."""
    return f"{state}.TXT", f"{state},{gender},{year},{name},{count}"


def make_track_row(hour: float = 0, **cells: object) -> tuple:
    """Build a valid `storm_tracks` row, overriding the defaults with `cells`."""
    defaults = {
        "id": "KV012001",
        "name": "ANNA",
        "records": 1,
        "date": f"{at_hour(hour):%Y-%m-%d}",
        "time": f"{at_hour(hour):%H%M}",
        "identifier": None,
        "type": "HU",
        "latitude": "20.0N",
        "longitude": "70.0W",
        "wind": 70,
        "pressure": 980,
        "state": None,
    }
    return tuple(
        None if value is None else str(value) for value in (defaults | cells).values()
    )


def make_track_update(
    update_id: int, issued_hour: float, observed_hour: float = 0, **fields: object
) -> tuple:
    """Build a valid `track_updates` upsert, overriding the defaults with `fields`."""
    defaults = {
        "change": "upsert",
        "id": "KV012001",
        "observed_at": at_hour(observed_hour),
        "name": "ANNA",
        "type": "HU",
        "latitude": 20.0,
        "longitude": -70.0,
        "wind": 70,
        "pressure": 980,
        "remarks": None,
    }
    return update_id, at_hour(issued_hour), *(defaults | fields).values()


def make_name_revision(
    revision_id: int,
    issued_hour: float,
    births: int | None,
    name: str = "Anna",
    year: int = 2001,
) -> tuple:
    """Build a `name_revisions` row: an upsert, or a delete if `births` is None."""
    change_type = "delete" if births is None else "upsert"
    return revision_id, at_hour(issued_hour), change_type, "AA", "F", year, name, births
