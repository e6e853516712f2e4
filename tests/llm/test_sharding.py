import random
import zlib
from collections import Counter, defaultdict
from itertools import batched, pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from netsieve.llm import queries
from netsieve.llm.sharding import hilbert_index, hilbert_shards, write_shards
from netsieve.small_tables import create_small_df
from tests.llm.corpus import documents, edge_case_rows, uses_python_worker
from tests.support.tables import read_rows


def assert_balanced_contiguous_shards(rows: list, n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    indexes = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert indexes == sorted(indexes)


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, n_axes, bits):
    grid = [(cell,) for cell in product(range(2**bits), repeat=n_axes)]
    cells_df = create_small_df(spark, grid, "cell array<int>")
    path = sorted(
        cells_df.select(hilbert_index(F.col("cell"), n_axes, bits), "cell").collect()
    )
    assert [index for index, _ in path] == list(range(len(grid)))
    for (_, current_cell), (_, next_cell) in pairwise(path):
        assert (
            sum(abs(a - b) for a, b in zip(current_cell, next_cell, strict=True)) == 1
        )


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    rng = random.Random(0)
    points = [
        (doc_id, rng.expovariate(1), rng.randrange(10**6)) for doc_id in range(4000)
    ]
    sharded_df = hilbert_shards(
        create_small_df(spark, points, "doc_id long, x double, y long"), "xy", 64
    )
    shard_stats = write_shards(
        sharded_df, str(tmp_path / "shards"), ["x", "y"]
    ).collect()
    assert sum(stats.min_x <= 0.5 <= stats.max_x for stats in shard_stats) <= 16
    assert sum(stats.min_y <= 300_000 <= stats.max_y for stats in shard_stats) <= 16
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 64
    assert_balanced_contiguous_shards(
        spark.read.parquet(str(tmp_path / "shards")).collect(), 64
    )


def test_large_shard_is_written_by_multiple_tasks_in_slot_order(spark, tmp_path):
    sharded_df = spark.range(1000).selectExpr(
        "0 AS shard", "999 - id AS slot", "id AS x"
    )
    write_shards(sharded_df, str(tmp_path / "shards"), ["x"], rows_per_file=60)
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    slots = [tuple(pq.read_table(file)["slot"].to_pylist()) for file in files]
    assert slots == list(batched(range(1000), 60))
    assert len({file.name.split("-")[1] for file in files}) > 1


@pytest.mark.parametrize("n_shards", [7, 500])
def test_shards_are_balanced_with_edge_cases_and_skew(spark, n_shards):
    rows = [*edge_case_rows(), *((doc_id, "same") for doc_id in range(200))]
    docs_df = documents(spark, rows)
    sharded_df = hilbert_shards(docs_df, ["source", "n_chars"], n_shards)
    assert not uses_python_worker(sharded_df)
    assert set(sharded_df.columns) == {*docs_df.columns, "curve_index"}
    result = sharded_df.collect()
    assert Counter(row[:2] for row in result) == Counter(row[:2] for row in rows)
    assert_balanced_contiguous_shards(result, n_shards)


def test_cells_shards_and_slots_match_reference_sort(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.choice([None, 0, 0, n % 99]), rng.choice("abcde")) for n in range(203)
    ]
    grid_df = create_small_df(
        spark, zip(product(range(8), repeat=2)), "cell array<int>"
    )
    indexes = grid_df.select("cell", hilbert_index(F.col("cell"), 2, 3)).collect()
    index_by_cell = {tuple(cell): index for cell, index in indexes}

    def get_bucket(row: tuple, axis: int) -> int:
        values = [other_row[axis] for other_row in rows if other_row[axis] is not None]
        n_below = 0 if row[axis] is None else sum(value < row[axis] for value in values)
        return 8 * n_below // len(values)

    expected, shard_sizes = [], Counter()
    sorted_keys = sorted(
        (index_by_cell[get_bucket(row, 1), get_bucket(row, 2)], row[0]) for row in rows
    )
    for rank, (index, doc_id) in enumerate(sorted_keys):
        shard = rank * 9 // len(rows)
        expected.append((doc_id, index, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    sharded_df = hilbert_shards(
        create_small_df(spark, rows, "doc_id long, x long, y string"), "xy", 9, 3
    )
    assert sorted(sharded_df.drop("x", "y").collect()) == sorted(expected)


def test_empty_table(spark):
    assert hilbert_shards(documents(spark, []), ["lang"], 4).collect() == []


def test_query_returns_metadata_for_every_document(spark, small_fleet):
    result = queries.hilbert_sharding(spark, small_fleet).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_rows(small_fleet, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in result) == sorted(expected)
    assert_balanced_contiguous_shards(result, 40)
