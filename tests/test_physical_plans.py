"""Test the physical plan properties that determine how jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from netsieve.operators import skew
from netsieve.operators.inventory import scan_entries
from netsieve.operators.ordered import SLICE, Ordering
from netsieve.plans import (
    addressing,
    audit,
    designs,
    inventory,
    rendering,
    snapshots,
    submissions,
    validation,
)
from netsieve.sources.fleet import Fleet
from tests.support.examples import config, design, design_interface, reading
from tests.support.expected import name_of
from tests.support.tables import write_tables


@pytest.fixture
def plan_of(spark, small_fleet, capsys):
    def explain(job) -> str:
        result_df = job(spark, small_fleet)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_required_shuffles(plan: str) -> int:
    """Count planner-inserted shuffles, excluding the repartition that parallelizes small inputs."""
    return plan.count("ENSURE_REQUIREMENTS")


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (snapshots.interface_properties, 0),
        (rendering.render_interfaces, 0),
        (designs.ospf_interfaces, 0),
        (designs.ospf_area_conflicts, 0),
        (designs.ospf_dangling_references, 0),
        (designs.undefined_key_chains, 0),
        (audit.l3_design_check, 1),
        (snapshots.snapshot_diff, 1),
        (submissions.check_types, 1),
    ],
    ids=lambda param: name_of(param) if callable(param) else None,
)
def test_job_avoids_python_udfs_and_extra_shuffles(plan_of, job, n_shuffles):
    plan = plan_of(job)
    assert count_required_shuffles(plan) <= n_shuffles
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        addressing.management_subnet_lookup,
        addressing.subnet_overlaps,
        addressing.supernet_utilization,
        designs.area_route_summaries,
        snapshots.frequent_config_lines,
        snapshots.static_route_check,
    ],
    ids=name_of,
)
def test_containment_checks_avoid_nested_loop_and_cartesian_joins(plan_of, job):
    assert not re.search("NestedLoop|Cartesian", plan_of(job))


def test_design_check_pushes_down_prefix_filter_and_prunes_columns(plan_of):
    plan = plan_of(audit.l3_design_check)
    assert "StringStartsWith(interface,Loopback)" in plan
    assert "description" not in re.search("ReadSchema: .*", plan)[0]


@pytest.mark.parametrize(
    "job", [audit.l3_design_check, audit.one_public_ipv4], ids=name_of
)
def test_audit_selectors_are_pushed_down(spark, small_fleet, capsys, job):
    job(spark, small_fleet, devices=["r1"], names="lo.*").explain()
    pre_shuffle_plan = capsys.readouterr().out.rpartition("WindowGroupLimit")[2]
    assert "lower(host" in pre_shuffle_plan and "RLIKE(interface" in pre_shuffle_plan


@pytest.mark.parametrize(
    "job",
    [audit.l3_design_check, audit.mtu_audit, snapshots.baseline_compliance],
    ids=name_of,
)
def test_tasks_shuffle_only_latest_row_per_key(plan_of, job):
    shuffle_above_limit = r"Exchange \(\d+\)\n[ :+-]*WindowGroupLimit"
    assert re.search(shuffle_above_limit, plan_of(job))


def test_intent_files_are_decoded_once_and_documents_are_not_shuffled(plan_of):
    plan = plan_of(validation.compliance_scorecard)
    assert len(re.findall(r"\n\(\d+\) ArrowEvalPython", plan)) == 1
    shuffled_cols = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: .*ENSURE_REQUIREMENTS", plan
    )
    assert shuffled_cols and not re.search(r"\b(doc|text)#", " ".join(shuffled_cols))


def test_frequent_config_lines_parses_configs_once(spark, small_fleet, capsys):
    lines_df = snapshots.frequent_config_lines(spark, small_fleet)
    lines_df.collect()
    lines_df.explain("formatted")
    assert re.search(
        r"ReusedExchange .*\nOutput \[2\]: \[line#", capsys.readouterr().out
    )


def test_remediation_does_not_broadcast_intended_or_running_lines(
    spark, tmp_path, capsys
):
    fleet = write_tables(
        tmp_path,
        device_intent=[design("r1", design_interface("e1", "10.0.0.1"), ospf=None)],
        config_files=[config("r1", "interface e1\n no shutdown\n")],
    )
    lines_df = rendering.remediation_lines(spark, fleet)
    assert [row.line for row in lines_df.collect()] == [
        "ip address 10.0.0.1 255.255.255.0"
    ]
    lines_df.explain()
    joins = re.findall(r"(\w+Join) \[network#\d+, host#", capsys.readouterr().out)
    assert set(joins) == {"SortMergeJoin"}


def test_rollout_does_not_broadcast_host_or_subnet_tables(spark, tmp_path, monkeypatch):
    hosts = [f"r{i}" for i in range(12)]
    fleet = write_tables(
        tmp_path,
        device_intent=[design(host, ospf=None) for host in hosts],
        config_files=[config(host, "interface stray\n") for host in hosts],
        interface_readings=[
            reading(host, "e1", f"10.0.{i // 2}.0/24") for i, host in enumerate(hosts)
        ],
    )
    broadcast_dfs = []
    original_broadcast = F.broadcast

    def record_broadcast(df):
        broadcast_dfs.append(df)
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", record_broadcast)
    waves_df = rendering.rollout_waves(spark, fleet)
    assert sorted(row.wave for row in waves_df.collect()) == [1] * 6 + [2] * 6
    # The single broadcast row is the network's latest upload.
    assert max(df.count() for df in broadcast_dfs) == 1


def scanned_entries(spark, source):
    return scan_entries(Fleet(spark, source).table("inventory_files"))


@pytest.mark.parametrize(
    ("job", "whole"),
    [
        (scanned_entries, "decoded"),
        (inventory.resolve_inventory, "group_names"),
        (designs.key_hygiene, "chain"),
        (designs.ospf_area_conflicts, "col"),
        (snapshots.interface_properties, "text"),
    ],
)
def test_source_column_is_pruned_from_exploded_rows(plan_of, job, whole):
    retained_cols = re.findall(
        r"Generate.*\n.*\nArguments: .*, \[(.*)\], (?:true|false), ", plan_of(job)
    )
    assert retained_cols and not re.search(rf"\b{whole}#", " ".join(retained_cols))


def test_only_skewed_groups_are_split_into_slices(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1000)
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 999).otherwise(-1)
    )
    slice_sizes_df = (
        Ordering(["key"], ["id"]).prepare(skewed_df).groupBy("key", SLICE).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 1000
    assert slice_sizes_df.filter("key >= 0").select(SLICE).distinct().count() == 1
