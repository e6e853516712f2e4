"""Tests for result tables, reports and the snapshot store across reruns and interruptions."""

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from netsieve.plans import (
    audit,
    audit_sql,
    ingestion,
    inventory,
    rendering,
    snapshots,
    snapshots_sql,
    submissions,
)
from netsieve.small_tables import create_small_df
from netsieve.sources.fleet import Locations, SnapshotFolder
from netsieve.sources.folders import read_text_files
from netsieve.sources.reports import FORMAT_OPTIONS, Report
from netsieve.sources.results import ResultTable, Results
from netsieve.sources.snapshots import SnapshotStore
from netsieve.streaming import changes
from netsieve.streaming.readings import stream_link_flaps, stream_policy_audit
from tests.support.examples import config, reading, submission
from tests.support.expected import expected_rows, name_of
from tests.support.tables import (
    add_file,
    assert_same_rows,
    at,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
    write_tree,
)

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
LOGGING_JOBS = [
    audit.interface_history,
    changes.stream_change_outages,
    changes.stream_config_changes,
    changes.stream_validate_submissions,
    stream_link_flaps,
    stream_policy_audit,
]


def stop(*args, **kwargs):
    raise InterruptedError


def pairs(spark, *rows):
    return create_small_df(spark, rows, "key string, value long")


def test_failed_write_preserves_previous_table(spark, tmp_path):
    table = Results(spark, tmp_path / "run [1] {a}").table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, ("a", 1)))
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(100).select(
                F.assert_true(F.col("id") < 99, "halfway").cast("long").alias("x")
            )
        )
    assert collect_rows(table.read()) == [("a", 1)]
    table.replace(pairs(spark), ["key"])
    assert collect_rows(table.read()) == [] and table.read().columns == ["key", "value"]


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = Results(spark, tmp_path / "run [1] {a}").log("t")
    for batch_id in (0, 1, 1):
        table.append(pairs(spark, ("a", batch_id)), batch_id)
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])
    with pytest.raises(ValueError, match="checkpoint"):
        table.append(pairs(spark), 0)


def test_keyed_log_returns_latest_row_per_key_and_ignores_failed_batch(spark, tmp_path):
    log = Results(spark, tmp_path).log("t", ["key"])
    log.append(pairs(spark, ("a", 1), ("b", 1), ("c", 1)), 0)
    with pytest.raises(Exception, match="halfway"):
        log.append(
            pairs(spark, ("c", 9)).withColumn("value", F.raise_error("halfway") + 1), 1
        )
    log.append(pairs(spark, ("a", 2), ("d", 2)), 1, removed=pairs(spark, ("b", 1)))
    assert_same_rows(Results(spark, tmp_path).read("t"), [("a", 2), ("c", 1), ("d", 2)])


@pytest.mark.parametrize("job", LOGGING_JOBS, ids=name_of)
def test_fleet_wide_batch_prunes_earlier_days(
    spark, job, rule_tables, tmp_path, side_by_side
):
    def make_daily_rows(day: int) -> dict[str, list[dict]]:
        noon = at(days=day, hours=12)
        down = {"polled_at": noon, "received_at": noon, "active": False}
        return {
            "interface_readings": [
                reading(host, "Vlan1", **down) for host in ("r1", "r2") * 3
            ],
            "section_docs": [submission(24 * day + 12, "{}")],
            "config_files": [
                config(host, f"{day // 2}", day=day) for host in ("r1", "r2")
            ],
        }

    def check_pruning(job_fn) -> None:
        policy = {"policy_id": "all", "prefix": "", "supernet": "10.0.0.0/8"}
        static = {**rule_tables, "address_policies": [policy]}
        folder = tmp_path / name_of(job_fn)
        source = write_tables(folder / "in", **static, **make_daily_rows(0))
        job_fn(spark, source, folder / "out")
        old_files = list(folder.glob(f"out/*/*/event_day={at().date()}/*.parquet"))
        # Corrupt the old partitions so any read fails. Skip daily counts, which are the result.
        for file in old_files:
            if "daily_policy_counts" not in file.parts:
                file.write_bytes(b"made-up junk")
        batch = make_daily_rows(2)
        for name, rows in batch.items():
            add_file(source, name, rows)
        is_stream = job_fn is not audit.interface_history
        df = job_fn(
            spark,
            source if is_stream else write_tables(folder, **batch),
            folder / "out",
        )
        assert_same_rows(df, expected_rows(job_fn, source))
        assert old_files

    side_by_side(check_pruning)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (rendering.render_device_config, "configs"),
        (submissions.host_verdicts, "host_verdicts/parquet"),
    ],
)
def test_host_filter_skips_all_but_one_file(spark, sample_fleet, tmp_path, job, table):
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    try:
        job(spark, sample_fleet, tmp_path)
    finally:
        spark.conf.unset(COALESCE_PARTITIONS_KEY)
    data = ds.dataset(Results(spark, tmp_path).table(table).latest_folder())
    hosts = sorted(set(data.to_table(["host"])["host"].to_pylist()))
    for host in hosts[::40]:
        counts = [
            f.subset(ds.field("host") == host).num_row_groups
            for f in data.get_fragments()
        ]
        assert sorted(counts) == [0] * 7 + [1]


def test_verdict_report_round_trips_in_every_format(
    spark, odd_fleet, small_fleet, tmp_path
):
    submissions.host_verdicts(spark, small_fleet, tmp_path)
    verdicts = submissions.host_verdicts(spark, odd_fleet, tmp_path)
    for file_format in FORMAT_OPTIONS:
        assert_same_rows(
            Report(Results(spark, tmp_path), "host_verdicts").read(file_format),
            verdicts,
        )


def test_reports_preserve_nulls_and_special_characters(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "cr\r\nlf",
        "#",
        "\\",
        "é🙂",
    ]
    df = create_small_df(
        spark, [(text, [text]) for text in texts], "text string, nested array<string>"
    )
    report = Report(Results(spark, tmp_path), "r")
    report.replace(df)
    for file_format in FORMAT_OPTIONS:
        assert_same_rows(report.read(file_format), df)


def test_read_text_files_includes_empty_files_and_special_character_paths(
    spark, tmp_path
):
    texts = {"a b/50%+é.yml": "x\r\ny", "empty.yml": "", "k=v/deep/empty too": ""}
    files = read_text_files(spark, write_tree(tmp_path / "my [tree]", texts))
    assert_same_rows(files.select("file_path", "text"), texts.items())


def test_snapshot_store_handles_out_of_order_and_duplicate_uploads(
    spark, odd_fleet, tmp_path
):
    files = read_rows(odd_fleet, "config_files")
    for step, days in enumerate([(2,), (0, 3), (1, 2)]):
        batch = [
            row for row in files if row["uploaded_at"] in [at(days=day) for day in days]
        ]
        source = write_tables(tmp_path / str(step), config_files=batch)
        stored = snapshots.snapshot_store(spark, source, tmp_path / "out")
    assert_same_rows(stored, run_sql(odd_fleet, snapshots_sql.SNAPSHOT_STORE))

    snapshot = SnapshotStore(spark, f"{tmp_path}/out/snapshots").read("007", "a/b")
    key = ("007", "a/b", at(days=1))
    assert_same_rows(
        snapshot,
        [f for f in files if (f["network"], f["snapshot"], f["uploaded_at"]) == key],
    )


def test_snapshot_replacement_is_atomic(spark, tmp_path, monkeypatch):
    def upload(name: str, day: int, *files: str) -> set:
        folder = write_tree(tmp_path / f"{name}-{day}", dict.fromkeys(files, "end\n"))
        source = Locations(snapshot=SnapshotFolder(folder, "lab", name, at(days=day)))
        return set(
            collect_rows(
                snapshots.snapshot_store(spark, source, tmp_path / "out").select(
                    "snapshot", "host"
                )
            )
        )

    assert upload("first", 0) == set()
    upload("first", 1, "a.cfg", "b.cfg")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ResultTable, "replace", stop)
        upload("first", 2, "c.cfg")
    assert upload("second", 1, "a.cfg") == {
        ("first", "a"),
        ("first", "b"),
        ("second", "a"),
    }
    assert upload("first", 2, "c.cfg") == {("first", "c"), ("second", "a")}
    assert upload("first", 3) == {("second", "a")}


def test_history_handles_late_replayed_and_interrupted_batches(
    spark, odd_fleet, tmp_path, monkeypatch
):
    readings = read_rows(odd_fleet, "interface_readings")
    batches = [readings[:500], readings[500:520], readings[520:]]
    first, second, third = (
        write_tables(tmp_path / str(n), interface_readings=rows)
        for n, rows in enumerate(batches)
    )
    out = tmp_path / "out"
    audit.interface_history(spark, first, out)
    audit.interface_history(spark, third, out)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ResultTable, "replace", stop)
        audit.interface_history(spark, second, out)
    expected = run_sql(odd_fleet, audit_sql.INTERFACE_HISTORY)
    assert_same_rows(audit.interface_history(spark, second, out), expected)
    assert_same_rows(audit.interface_history(spark, first, out), expected)


def test_history_recovers_interrupted_batch_on_next_load(spark, tmp_path, monkeypatch):
    def load(*hosts: str):
        readings = [reading(host, "Vlan1") for host in hosts]
        source = write_tables(tmp_path / hosts[0], interface_readings=readings)
        return audit.interface_history(spark, source, tmp_path / "out")

    load("r1", "r3")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ResultTable, "replace", stop)
        load("r2", "r1")
    assert_same_rows(
        load("r3").select("host", "n_readings"), [("r1", 2), ("r2", 1), ("r3", 2)]
    )


def test_snapshot_read_prunes_other_load_partitions(spark, tmp_path, capsys):
    for name in ("old", "new"):
        source = write_tables(
            tmp_path / name, config_files=[config(name, "", snapshot=name)]
        )
        snapshots.snapshot_store(spark, source, tmp_path / "out")
    store = SnapshotStore(spark, f"{tmp_path}/out/snapshots")
    by_name = store.read(snapshot="old")
    by_key = store.read("lab", "old")
    by_name.explain()
    assert "dynamicpruningexpression(load" in capsys.readouterr().out
    assert (
        collect_rows(by_key[["file_name"]])
        == collect_rows(by_name[["file_name"]])
        == [("old.cfg",)]
    )
    assert len([path for path in by_key.inputFiles() if "/texts/" in path]) == 1
    assert store.read("elsewhere").isEmpty()


def test_inventory_tables_contain_no_credentials(spark, odd_fleet, tmp_path):
    inventory.inventory_scan(spark, odd_fleet, tmp_path)
    inventory.inventory_upsert(spark, odd_fleet, tmp_path)
    for name in [
        "hosts",
        "groups",
        "defaults",
        "unreadable_inventory_files",
        "inventory_hosts",
    ]:
        rows = collect_rows(Results(spark, tmp_path).table(name).read())
        assert rows and "demo-user" not in repr(rows) and "made-up" not in repr(rows)


def test_inventory_upsert_is_idempotent(spark, odd_fleet, tmp_path):
    def run_upsert(source: str) -> list[dict]:
        inventory.inventory_upsert(spark, source, tmp_path / "out")
        stored = Results(spark, tmp_path / "out").table("inventory_hosts").read()
        return stored.drop("action", "source_file").toArrow().to_pylist()

    rows = run_upsert(odd_fleet)
    assert None not in {row["host_pos"] for row in rows}
    files = read_rows(odd_fleet, "inventory_files")
    assert_same_rows(
        run_upsert(
            write_tables(tmp_path / "next", inventory_hosts=rows, inventory_files=files)
        ),
        rows,
    )


def test_rejected_inputs_are_quarantined_with_reasons(spark, odd_fleet, tmp_path):
    audit.audit_policies(spark, odd_fleet, tmp_path)
    ingestion.rule_scan(spark, odd_fleet, tmp_path)
    submissions.promote_submissions(spark, odd_fleet, tmp_path)
    results = Results(spark, tmp_path)

    reasons = dict(
        collect_rows(
            results.table("invalid_policies").read().select("policy_id", "reason")
        )
    )
    assert {"host-bits", "too-long", "none"} <= set(reasons) and all(reasons.values())
    assert "schema/sketch/ntp_schema.yml" in dict(
        collect_rows(results.table("unreadable_schema_files").read())
    )
    rejected = results.table("rejected_submissions").read()
    assert rejected.agg(F.min(F.size("findings"))).first()[0] == 1
    assert {"interfaces", "ospf", "keychains"} < set(
        results.table("device_intent").read().columns
    )
