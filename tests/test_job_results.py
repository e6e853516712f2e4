"""Compare each job that has an exact result with its SQL or Python reference implementation."""

import json

import pytest

from netsieve.plans import (
    addressing,
    audit,
    audit_sql,
    designs,
    ingestion,
    inventory,
    rendering,
    rendering_sql,
    snapshots,
    submissions,
    topology,
    validation,
)
from netsieve.streaming import changes
from tests.support import plain_documents
from tests.support.expected import REFERENCE_PYTHON, SQL, expected_rows, name_of
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)

# Jobs whose execution strategy depends on the size of a group or lookup table.
SIZE_AWARE_JOBS = [
    addressing.duplicate_addresses,
    addressing.loopback_renumbering,
    audit.group_policy_audit,
    audit.interface_availability,
    audit.interface_history,
    audit.offender_episodes,
    changes.stream_config_changes,
    designs.description_peer_check,
    designs.duplicate_router_ids,
    designs.key_hygiene,
    designs.ospf_area_partitions,
    designs.ospf_path_costs,
    ingestion.credential_scan,
    inventory.group_members,
    inventory.inventory_change_impact,
    inventory.resolve_inventory,
    snapshots.snapshot_diff,
    snapshots.snapshot_scan,
    snapshots.snapshot_store,
    submissions.revision_diff,
    topology.l3_links,
    topology.single_points_of_failure,
    topology.topology_islands,
]


def assert_matches_reference(spark, job, input_dir: str) -> int:
    """Assert that a job matches its reference implementation and return the row count."""
    result_df = job(spark, input_dir)
    expected = expected_rows(job, input_dir)
    assert job not in SQL or result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
    return len(expected)


@pytest.mark.parametrize("job", [*SQL, *REFERENCE_PYTHON], ids=name_of)
@pytest.mark.parametrize("fleet", ["sample_fleet", "odd_fleet", "empty_fleet"])
def test_job_matches_reference(spark, job, fleet, request, side_by_side):
    input_dir = request.getfixturevalue(fleet)
    n_rows = side_by_side(
        lambda job_fn: assert_matches_reference(spark, job_fn, input_dir)
    )
    assert n_rows > 0 or fleet == "empty_fleet"


@pytest.mark.parametrize("job", SIZE_AWARE_JOBS, ids=name_of)
def test_job_matches_reference_above_size_limits(
    spark, job, odd_fleet, tiny_limits, side_by_side
):
    side_by_side(lambda job_fn: assert_matches_reference(spark, job_fn, odd_fleet))


@pytest.mark.parametrize("section", ["ospf", "keychains"])
def test_check_section_handles_non_default_sections(spark, odd_fleet, section):
    report = validation.check_section(spark, odd_fleet, section=section)
    assert collect_rows(report) == collect_rows(
        plain_documents.check_section(odd_fleet, section)
    )


def test_section_scan_matches_reference(spark, any_fleet):
    rows = ingestion.section_scan(spark, any_fleet).toArrow().to_pylist()
    for row in rows:
        assert bool(row.pop("parse_error")) != row["readable"]
        row["doc"] = row["doc"] and plain_documents.to_canonical_json(
            json.loads(row["doc"])
        )
    assert_same_rows(rows, plain_documents.section_scan(any_fleet))


def test_compliance_scorecard_matches_reference(spark, any_fleet):
    noncompliant_hosts = set(
        run_sql(any_fleet, audit_sql.L3_DESIGN_CHECK)["host"].to_pylist()
    )
    expected = plain_documents.compliance_scorecard(any_fleet, noncompliant_hosts)
    assert_same_rows(validation.compliance_scorecard(spark, any_fleet), expected)


def test_build_fleet_configs_matches_reference(spark, any_fleet, tmp_path):
    validated_source = write_tables(
        tmp_path,
        device_intent=plain_documents.validated_designs(any_fleet),
        inventory_hosts=read_rows(any_fleet, "inventory_hosts"),
        inventory_groups=read_rows(any_fleet, "inventory_groups"),
    )
    configs = collect_rows(
        run_sql(validated_source, rendering_sql.RENDER_DEVICE_CONFIG)
    )
    invalid_hosts = [row[0] for row in plain_documents.validate_fleet(any_fleet)]
    expected = [(host, "rendered", 0, config) for host, config in configs]
    expected += [
        (host, "blocked", invalid_hosts.count(host), None)
        for host in set(invalid_hosts)
    ]
    assert_same_rows(rendering.build_fleet_configs(spark, any_fleet), expected)
