"""Tests for streaming jobs with multi-file input, out-of-order rows, failures and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from netsieve.sources.logs import BatchLog
from netsieve.sources.results import Results
from netsieve.streaming import changes, readings
from netsieve.streaming.runner import StreamDeduplicator, StreamOptions
from tests.support import plain_documents
from tests.support.examples import reading, submission
from tests.support.expected import expected_rows, name_of
from tests.support.tables import (
    add_file,
    assert_same_rows,
    at,
    read_rows,
    collect_rows,
    write_tables,
)

STREAMING_TABLES = ["interface_readings", "section_docs", "config_files"]
STATIC_TABLES = ["field_rules", "allowed_values", "address_policies"]
STREAMING_JOBS = [
    readings.stream_interface_state,
    readings.stream_policy_audit,
    readings.stream_link_flaps,
    changes.stream_validate_submissions,
    changes.stream_config_changes,
    changes.stream_change_outages,
]


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=name_of)
def test_restart_after_failed_batch(spark, job, odd_fleet, tmp_path, monkeypatch):
    source, out = tmp_path / "in", tmp_path / "out"
    original_append = BatchLog.append

    def add_input_files(part: int) -> None:
        for name in STREAMING_TABLES:
            add_file(source, name, read_rows(odd_fleet, name)[part::3])

    def append_and_fail(*args):
        original_append(*args)
        raise InterruptedError("stopped after the first table of the batch")

    for name in STATIC_TABLES:
        add_file(source, name, read_rows(odd_fleet, name))
    add_input_files(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchLog, "append", append_and_fail)
        job(spark, source, out)
    add_input_files(1)
    add_input_files(2)
    resumed = job(spark, source, out, options=StreamOptions(files_per_batch=1))
    assert_same_rows(resumed, expected_rows(job, odd_fleet))
    assert_same_rows(job(spark, source, out), resumed)


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=name_of)
def test_source_without_files_returns_empty_result(
    spark, job, odd_fleet, tmp_path, side_by_side
):
    for name in STATIC_TABLES:
        add_file(tmp_path, name, read_rows(odd_fleet, name))
    assert side_by_side(lambda job_fn: collect_rows(job_fn(spark, tmp_path))) == []


def test_very_late_submission_is_validated_exactly_once(spark, rule_tables, tmp_path):
    late = submission(1, "{}")
    recent = submission(1000, "{}")
    source = write_tables(tmp_path, **rule_tables, section_docs=[recent])
    add_file(source, "section_docs", [late, late, recent])
    options = StreamOptions(files_per_batch=1)
    verdicts = changes.stream_validate_submissions(spark, source, options=options)
    assert_same_rows(
        verdicts.select("submission_id", "status"), [(1, "PASSED"), (1000, "PASSED")]
    )


def test_side_outputs_contain_late_readings_and_failed_submissions(
    spark, odd_fleet, tmp_path
):
    readings.stream_policy_audit(spark, odd_fleet, tmp_path)
    changes.stream_validate_submissions(spark, odd_fleet, tmp_path)
    results = Results(spark, tmp_path)

    delays = {
        row["reading_id"]: row["received_at"] - row["polled_at"]
        for row in read_rows(odd_fleet, "interface_readings")
    }
    late_ids = [
        (reading_id,)
        for reading_id, delay in delays.items()
        if delay > readings.MAX_DELAY
    ]
    assert_same_rows(results.read("late_readings").select("reading_id"), late_ids)
    failed = [
        row
        for row in plain_documents.stream_validate_submissions(odd_fleet)
        if "FAILED" in row
    ]
    assert_same_rows(results.read("failed_submissions").drop("findings"), failed)


def test_policy_audit_shuffles_full_rows_only_for_late_readings(
    spark, tmp_path, monkeypatch
):
    on_time_fields = {"description": "timely uplink", "mtu": 1500}
    late = reading(
        "r1", "Vlan1", "10.0.0.0/24", received_at=at(days=2), description="slow", mtu=9
    )
    rows = [
        reading("r1", "Vlan1", "10.0.0.0/24", **on_time_fields),
        reading("r1", "Vlan2", "11.0.0.0/24", **on_time_fields),
        reading("r1", "Vlan3", "11.0.0.0/24", None, active=False, **on_time_fields),
        reading("r1", "Vlan4", all_prefixes=None, active=None, **on_time_fields),
        reading(
            "r1",
            "Vlan5",
            "10.0.0.0/24",
            network=None,
            reading_id=None,
            **on_time_fields
        ),
        reading("r1", "Vlan6", "10.0.0.0/24", received_at=None, **on_time_fields),
        reading("r1", None, "10.0.0.0/24", **on_time_fields),
        late,
    ]
    policy = {"policy_id": "all", "prefix": "", "supernet": "10.0.0.0/8"}
    source = write_tables(
        tmp_path / "in", address_policies=[policy], interface_readings=rows * 2
    )
    add_file(
        source, "interface_readings", [rows[0], late, rows[1] | {"network": "other"}]
    )
    captured_rows = []
    deduplicate = StreamDeduplicator.of

    def capture_rows(deduplicator, batch, batch_id):
        captured_rows.extend(batch.collect())
        return deduplicate(deduplicator, batch, batch_id)

    monkeypatch.setattr(StreamDeduplicator, "of", capture_rows)
    options = StreamOptions(files_per_batch=1)
    counts = readings.stream_policy_audit(
        spark, source, tmp_path / "out", options=options
    )
    day = at().date()
    assert_same_rows(
        counts, [(day, "lab", "all", 4, 2, 1), (day, None, "all", 1, 0, 0)]
    )
    full_late_rows = [
        row for row in read_rows(source, "interface_readings") if row["mtu"] == 9
    ]
    assert_same_rows(
        Results(spark, tmp_path / "out").read("late_readings"), full_late_rows[:1]
    )
    assert captured_rows and "timely uplink" not in repr(captured_rows)


def test_late_reading_merges_two_flap_sessions(spark, tmp_path):
    def make_down_rows(*minutes: int) -> list[dict]:
        port = {
            "network": "lab",
            "host": "r1",
            "interface": "Vlan1",
            "admin_up": True,
            "active": False,
        }
        return [
            {
                **port,
                "reading_id": m,
                "polled_at": at(minutes=m),
                "received_at": at(hours=9),
            }
            for m in minutes
        ]

    def collect_sessions() -> list[tuple]:
        return sorted(
            row[3:]
            for row in collect_rows(
                readings.stream_link_flaps(spark, source, tmp_path / "out")
            )
        )

    source = write_tables(
        tmp_path / "in", interface_readings=make_down_rows(0, 5, 25, 65, 66, 67, 88)
    )
    assert collect_sessions() == [
        (at(), at(minutes=25), 3),
        (at(minutes=65), at(minutes=67), 3),
    ]
    add_file(source, "interface_readings", make_down_rows(45, 45, 5))
    assert collect_sessions() == [(at(), at(minutes=67), 7)]


def test_running_stream_picks_up_new_files(spark, odd_fleet, tmp_path):
    rows = read_rows(odd_fleet, "interface_readings")
    source = write_tables(tmp_path / "in", interface_readings=rows[:400])
    job = readings.stream_interface_state
    options = StreamOptions(every="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, source, options=options)
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_file(source, "interface_readings", rows[400:])
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(future.result(), expected_rows(job, odd_fleet))
