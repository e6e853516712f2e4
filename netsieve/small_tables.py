"""Convert small reference tables, which do not grow with the fleet, between Spark and Python."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_ROWS = 100_000


def collect_small_table(rows: DataFrame, description: str) -> list[Row]:
    """Collect a reference table to the driver, raising ValueError if it exceeds ``MAX_ROWS``."""
    collected_rows = rows.take(MAX_ROWS + 1)
    if len(collected_rows) > MAX_ROWS:
        raise ValueError(f"more than {MAX_ROWS} {description}")
    return collected_rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and scans need no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
