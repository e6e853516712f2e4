"""Dispatch each graph to an in-memory or distributed solver based on its size."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from netsieve.operators.skew import join_lookup
from netsieve.session import save_step, ship_package

# Maximum rows per graph for a single task. This size takes a few seconds and about 200 MB.
MAX_TASK_EDGES = 250_000

Solver = Callable[[list[tuple]], Iterable[tuple]]


def solve_in_tasks(
    df: DataFrame, keys: Sequence[str], solver: Solver, result_schema: str
) -> DataFrame:
    """Apply ``solver`` to each graph's rows, excluding the keys. Callers must limit graph size."""
    ship_package(df.sparkSession)
    key_fields = df.select(*keys).schema.fields
    schema = StructType([*key_fields, *StructType.fromDDL(result_schema)]).toNullable()
    arrow_schema = to_arrow_schema(schema)
    input_columns = df.drop(*keys).columns

    def solve(key: tuple, graph: pa.Table) -> pa.Table:
        results = solver(
            list(zip(*(graph[name].to_pylist() for name in input_columns), strict=True))
        )
        key_values = tuple(scalar.as_py() for scalar in key)
        structs = pa.array(
            [key_values + row for row in results], pa.struct(arrow_schema)
        )
        return pa.Table.from_struct_array(structs)

    return df.groupBy(*keys).applyInArrow(lambda key, graph: solve(key, graph), schema)


def solve_in_one_task(df: DataFrame, solver: Solver, result_schema: str) -> DataFrame:
    """Solve the reduced large graphs in a single task. Callers must check that the rows fit."""
    results = solve_in_tasks(
        df.withColumn("_graph", F.lit("rest")), ["_graph"], solver, result_schema
    )
    return save_step(results.drop("_graph"))


def solve_by_size(
    df: DataFrame,
    keys: Sequence[str],
    task_solver: Solver,
    distributed_solver: Callable[[DataFrame], DataFrame],
    result_schema: str,
) -> DataFrame:
    """Solve small graphs with ``task_solver`` and large ones with ``distributed_solver``.

    Returns the key columns and the columns of ``result_schema``. ``df`` is read multiple times.
    """
    keys = list(keys)
    large_keys = (
        df.groupBy(keys).count().where(F.col("count") > MAX_TASK_EDGES).drop("count")
    )
    if large_keys.isEmpty():
        return solve_in_tasks(df, keys, task_solver, result_schema)
    large_keys = save_step(large_keys)
    small_graphs = join_lookup(df, large_keys, keys, "left_anti")
    large_graphs = save_step(join_lookup(df, large_keys, keys, "left_semi"))
    return solve_in_tasks(small_graphs, keys, task_solver, result_schema).unionByName(
        distributed_solver(large_graphs)
    )
