"""Reports published in Parquet, JSON and CSV formats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from netsieve.sources.results import ResultTable, Results

# Reader and writer options that give each format a lossless round trip.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def _nested_fields(df: DataFrame) -> list[StructField]:
    return [field for field in df.schema if not isinstance(field.dataType, AtomicType)]


class Report:
    """A result stored in all three formats. In CSV, nested columns are serialized as JSON."""

    def __init__(self, results: Results, name: str):
        self.tables = {
            fmt: ResultTable(
                results.spark, f"{results.folder}/{name}/{fmt}", fmt, options
            )
            for fmt, options in FORMAT_OPTIONS.items()
        }

    def replace(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once, write it in every format, and return the stored rows."""
        stored = self.tables["parquet"].replace(df)
        self.tables["json"].replace(stored)
        json_columns = {
            field.name: F.to_json(field.name) for field in _nested_fields(stored)
        }
        self.tables["csv"].replace(stored.withColumns(json_columns))
        return stored

    def read(self, file_format: str = "parquet") -> DataFrame:
        """Read the report in the given format, restoring its original column types."""
        df = self.tables[file_format].read()
        if file_format != "csv":
            return df
        nested_fields = _nested_fields(self.tables["parquet"].read())
        return df.withColumns(
            {f.name: F.from_json(f.name, f.dataType) for f in nested_fields}
        )
