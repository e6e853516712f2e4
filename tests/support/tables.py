"""Helpers to write small test tables and compare results regardless of row order."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from netsieve.schemas import SCHEMAS

START = datetime(2025, 3, 3, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return a timestamp offset from the start of the test period (a Monday)."""
    return START + timedelta(**offset)


def add_file(folder: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet file to a table, filling missing columns with null."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    # Write to a hidden file, then rename atomically so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / ".arriving")
    (table_dir / ".arriving").rename(path)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables, and an empty table for every other schema."""
    for name in SCHEMAS:
        add_file(folder, name, tables.get(name, ()))
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_tree(folder: Path, text_by_path: Mapping[str, str]) -> str:
    """Write text files from a mapping of relative path to content."""
    folder.mkdir(parents=True, exist_ok=True)
    for relative_path, text in text_by_path.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(text.encode())
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(sql).to_arrow_table()


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def collect_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows as nested tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return list(
        map(
            _to_hashable, result.to_pylist() if isinstance(result, pa.Table) else result
        )
    )


def assert_same_rows(actual, expected) -> None:
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(collect_rows(expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, like {sorted(extra, key=repr)[:3]}; "
        f"{len(missing)} missing rows, like {sorted(missing, key=repr)[:3]}"
    )
