"""Test render/parse round trips for designs and reuse of upstream job outputs."""

import pytest
from pyspark.sql import functions as F

from netsieve.functions import design_blocks, render
from netsieve.models import outages, roles
from netsieve.plans import (
    audit,
    ingestion,
    inventory,
    learning,
    rendering,
    snapshots_sql,
    submissions,
    validation,
)
from netsieve.sources.fleet import Locations
from tests.support import plain_documents
from tests.support.tables import (
    assert_same_rows,
    at,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)

# The key-string value is a fake secret used only for testing.
HAND_MADE_CONFIG = """\
interface Vlan 1\r
 ip  address 10.0.0.1  255.255.255.0
 ip address 10.0.1.1 255.255.255.0 secondary
 mtu 99999999999999999999
 description mtu 9 \r
 shutdown
router ospf 10
 router-id 10.0.0.10
interface Vlan1
 no shutdown
 ip ospf cost -1
 interface Vlan9
interface Vlan2
 ip address 10.0.2.1 255.255.255.0
router ospf 1
 network 10.0.0.0 0.255.255.255 area 2
 network 10.0.0.0 0.0.255.255 area 1
 network 10.0.0.1 0.0.0.0 area 0
 ! a comment
key chain empty
key chain two
 key 1
 key 2
  key-string made up
"""


def test_valid_designs_render_identically_after_round_trip(spark, sample_fleet):
    designs_df = submissions.assemble_device_intent(spark, sample_fleet)
    # An empty key chain list renders as a bare separator, which parses the same as null.
    keychains = F.when(F.size("keychains") > 0, F.col("keychains"))
    devices_df = designs_df.withColumns({"keychains": keychains, "domain": F.lit("")})
    rendered_df = devices_df.withColumn("config", render.device_config())
    config = F.col("config")
    parsed_df = rendered_df.checkpoint().withColumns(
        {
            "interfaces": design_blocks.interfaces_section(config),
            "ospf": design_blocks.ospf_section(config),
            "keychains": design_blocks.keychains_section(config),
        }
    )
    pairs = collect_rows(
        parsed_df.select(config, render.device_config().alias("again"))
    )
    assert len(pairs) > 100
    assert [rerendered for _, rerendered in pairs] == [
        original for original, _ in pairs
    ]


def test_extracts_design_from_handwritten_config(spark, tmp_path):
    upload = {"network": "lab", "snapshot": "s", "uploaded_at": at()}
    files = [
        {**upload, "config_id": 1, "file_name": "r1.conf", "text": HAND_MADE_CONFIG},
        {**upload, "config_id": 2, "file_name": "r2.conf"},
    ]
    designs_df = rendering.designs_from_configs(
        spark, write_tables(tmp_path, config_files=files)
    )
    ospf_settings = (None, None, -1, None, None)
    interfaces = [
        ("Vlan 1", "10.0.0.1", "255.255.255.0", None, "mtu 9", True, ospf_settings)
    ]
    interfaces.append(("Vlan2", "10.0.2.1", "255.255.255.0", None, None, True, None))
    ospf = (None, None, [], False, [("10.0.0.1", "0"), ("10.0.2.1", "1")])
    keychains = [
        ("empty", None, []),
        ("two", None, [(1, None, None), (2, "made up", None)]),
    ]
    omitted_lines = [
        "interface Vlan1 > ip address 10.0.1.1 255.255.255.0 secondary",
        "interface Vlan1 > mtu 99999999999999999999",
        "interface Vlan1 > shutdown",
        "router ospf 10",
        "router ospf 10 > router-id 10.0.0.10",
        "interface Vlan1 > interface Vlan9",
        "router ospf 1 > network 10.0.0.0 0.255.255.255 area 2",
    ]
    assert_same_rows(
        designs_df,
        [
            ("r1", "lab", interfaces, ospf, keychains, omitted_lines),
            ("r2", "lab", [], None, None, []),
        ],
    )


def test_extracted_design_interfaces_match_current_configs(spark, any_fleet):
    expected = run_sql(
        any_fleet,
        f"""SELECT network, host, interface, admin_up, description
        FROM ({snapshots_sql.SNAPSHOT_SCAN})
        LEFT JOIN ({snapshots_sql.INTERFACE_PROPERTIES}) USING (config_id, host)""",
    )
    designs_df = rendering.designs_from_configs(spark, any_fleet)
    result_df = designs_df.select(
        "network", "host", F.inline_outer("interfaces")
    ).select("network", "host", F.replace("name", F.lit(" ")), "enabled", "description")
    assert_same_rows(result_df, expected)


def test_select_interfaces_can_query_current_configs(spark, odd_fleet):
    expected = run_sql(
        odd_fleet,
        f"""SELECT network, found.* EXCLUDE config_id FROM ({snapshots_sql.SNAPSHOT_SCAN})
        JOIN ({snapshots_sql.INTERFACE_PROPERTIES}) found USING (config_id)""",
    )
    source = Locations(odd_fleet, from_configs=True)
    result_df = audit.select_interfaces(
        spark, source, devices=None, names=None, properties=()
    )
    assert_same_rows(result_df, expected)


def test_validation_reuses_previously_decoded_documents(spark, odd_fleet, tmp_path):
    ingestion.section_scan(spark, odd_fleet, tmp_path / "out")
    tables = ["inventory_hosts", "field_rules", "allowed_values"]
    source = write_tables(
        tmp_path / "in", **{name: read_rows(odd_fleet, name) for name in tables}
    )
    findings_df = validation.validate_fleet(
        spark, Locations(source, earlier=str(tmp_path / "out"))
    )
    assert_same_rows(findings_df, plain_documents.validate_fleet(odd_fleet))


def test_upserts_are_idempotent_and_feed_downstream_jobs(spark, odd_fleet, tmp_path):
    source = Locations(odd_fleet, earlier=str(tmp_path))
    for upsert in (inventory.inventory_upsert, submissions.promote_submissions):
        merged_df = upsert(spark, odd_fleet, tmp_path)
        rerun_df = upsert(spark, source, tmp_path)
        assert_same_rows(rerun_df.drop("action"), merged_df.drop("action"))
        is_inserted = F.col("action") == "inserted"
        assert (
            not merged_df.filter(is_inserted).isEmpty()
            and rerun_df.filter(is_inserted).isEmpty()
        )
    assert_same_rows(
        rendering.render_ospf(spark, source).select("host"), merged_df.select("host")
    )


@pytest.mark.parametrize(
    ("job", "model"),
    [(learning.role_classifier, roles), (learning.link_outage_forecast, outages)],
)
def test_saved_model_scores_without_training(
    spark, small_fleet, tmp_path, monkeypatch, job, model
):
    expected_df = job(spark, small_fleet, tmp_path)
    monkeypatch.delattr(model, "train")
    assert_same_rows(
        job(spark, Locations(small_fleet, earlier=str(tmp_path))), expected_df
    )


def test_missing_upstream_results_dir_raises(spark, odd_fleet, tmp_path):
    with pytest.raises(FileNotFoundError):
        rendering.render_ospf(
            spark, Locations(odd_fleet, earlier=str(tmp_path / "typo"))
        )
