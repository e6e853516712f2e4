"""Filter devices and interfaces by a regex, a list of names or a DataFrame of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsieve.operators.skew import join_lookup

Selector = str | Sequence[str] | DataFrame | None


def filter_by_selector(df: DataFrame, column: str, selector: Selector) -> DataFrame:
    """Return the rows where ``column`` fully matches a regex, or is in a list or a DataFrame.

    Matching is case-insensitive. None, an empty regex and an empty list select all rows. A
    DataFrame selector must have a column of the same name, may contain duplicates, and selects
    nothing if it is empty. It is never collected to the driver.
    """
    name = F.col(column)
    if isinstance(selector, DataFrame):
        if column not in selector.columns:
            raise ValueError(f"the table that selects by {column} has no such column")
        join_key = F.lower(name).alias("_name")
        lookup = selector.select(join_key).distinct()
        return join_lookup(df.select("*", join_key), lookup, ["_name"], "left_semi")[
            df.columns
        ]
    if not selector:
        return df
    if isinstance(selector, str):
        return df.filter(name.rlike(rf"(?di)\A(?:{selector})\z"))
    return df.filter(F.lower(name).isin([value.lower() for value in selector]))
