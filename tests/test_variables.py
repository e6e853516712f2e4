"""Tests for inventory variables of any type, and for credential detection and redaction.

All user names, passwords and keys here are synthetic test data.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from netsieve.functions.secrets import SECRET
from netsieve.plans import ingestion, inventory
from netsieve.sources.fleet import Locations
from netsieve.sources.results import Results
from tests.support.examples import config, device, file_rows
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    write_tables,
    write_tree,
)

SECRET_NAMES = (
    """enable_secret Password snmp_community tacacs_key enablePassword password_hash
    secret2 ADMINPASSWORD sshUser APIKey key-string community""".split()
)
SECRET_VALUES = {
    "snmp": "{version: 3, v3: [{authPassword: made-up}]}",
    "backup": "['ftp://admin:made-up@backup.test/']",
}


def read_stored_text(folder: Path) -> str:
    return repr(
        [pq.read_table(path).to_pylist() for path in folder.rglob("part-*.parquet")]
    )


def test_lists_and_mappings_are_inherited_without_merging(spark, tmp_path):
    tree = {
        "hosts.yaml": "r1: {groups: [g], data: {ntp_servers: null}}\nr2: {data: {log: {b: 2}}}",
        "groups.yaml": "g: {data: {ntp_servers: [a, b]}}\ndefaults: {data: {beaten: 1}}",
        "defaults.yaml": "data: {ntp_servers: [], log: {z: 1500.0, a: {é: null}}, site: 'a\"b'}",
    }
    df = inventory.resolve_inventory(
        spark, Locations(inventory=write_tree(tmp_path, tree))
    )
    assert_same_rows(
        df,
        [
            ("r1", "ntp_servers", '["a","b"]', "g"),
            ("r1", "log", '{"a":{"é":null},"z":1500.0}', "defaults"),
            ("r1", "site", 'a"b', "defaults"),
            ("r2", "ntp_servers", "[]", "defaults"),
            ("r2", "log", '{"b":2}', None),
            ("r2", "site", 'a"b', "defaults"),
        ],
    )


def test_redacts_only_credentials_and_records_each_reason(spark, tmp_path):
    public = {
        "ospf_passive": "true",
        "key_chain": "k",
        "bgp_community": "1:2",
        "asn": "65001",
    }
    public |= {"gre_key": "7", "sort_key": "x", "10": "ten", "secretary": "x"}
    secrets = dict.fromkeys(SECRET_NAMES, "made-up") | SECRET_VALUES
    data = ", ".join(f"{name}: {value}" for name, value in (public | secrets).items())
    text = f"r1: {{username: made-up, options: {{pin: made-up}}, data: {{{data}}}}}"
    folder = write_tree(tmp_path / "inv", {"hosts.yaml": text})
    out = tmp_path / "out"
    source = Locations(write_tables(tmp_path / "tables"), inventory=folder)

    df = inventory.resolve_inventory(spark, source).select("var_name", "var_value")
    assert dict(collect_rows(df)) == public | dict.fromkeys(secrets, SECRET)
    inventory.inventory_scan(spark, source, out)
    inventory.inventory_upsert(spark, source, out)
    assert "gre_key" in read_stored_text(out) and "made-up" not in read_stored_text(out)
    withheld = (
        Results(spark, out)
        .table("withheld_inventory_keys")
        .read()
        .select("key", "reason")
    )
    assert dict(collect_rows(withheld)) == {
        **{f"data.{name}": "named like a credential" for name in SECRET_NAMES},
        "username": "named like a credential",
        "options": "no field of an entry",
        "data.snmp": "holds a credential",
        "data.backup": "holds a URL with a login",
    }


def test_change_impact_compares_types_and_redacts_credentials(spark, tmp_path):
    old_vars = {
        "mtu": "1500",
        "same": 'a"\x1f\n',
        "dbPassword": "made-up",
        "secret": "",
        "x": "1",
    }
    tables = write_tables(
        tmp_path / "tables",
        inventory_hosts=[
            device("r1", group_names=["g"], site="a", vars={"site": "beaten"}),
            device("r2", conf_sections=["ospf", None], site="b"),
        ],
        inventory_groups=[{"group_name": "g", "vars": old_vars}],
    )
    data = (
        r'mtu: 1500, same: "a\"\x1f\n", dbPassword: "", secret: true, 7: seven, site: c'
    )
    tree = {
        "hosts.yaml": "r2: {data: {conf_sections: [ospf, ~]}}\nnew: {data: {a: 1}}",
        "groups.yaml": f"g: {{data: {{{data}}}}}",
        "defaults.yaml": "password: made-up\ndata: {aaa: [{secret: {n: 1}}]}",
        "old/hosts.yaml": "[",
    }
    source = Locations(tables, inventory=write_tree(tmp_path / "inv", tree))
    assert_same_rows(
        inventory.inventory_change_impact(spark, source, tmp_path / "out"),
        [
            ("r1", "mtu", "changed", '"1500"', "1500", "g", False),
            ("r1", "dbPassword", "changed", None, None, "g", True),
            ("r1", "secret", "changed", '""', "true", "g", False),
            ("r1", "x", "removed", '"1"', None, None, False),
            ("r1", "aaa", "added", None, None, "defaults", True),
            ("r2", "aaa", "added", None, None, "defaults", True),
            ("r2", "site", "removed", '"b"', None, None, False),
        ],
    )
    text = read_stored_text(tmp_path / "out")
    assert "inv/old/hosts.yaml" in text and "made-up" not in text


def test_scan_detects_each_credential_type_and_counts_files_across_sources(
    spark, tmp_path
):
    lines = [
        "service password-encryption",
        "username a  secret 5 made-up",
        " key-string 7",
        " description password ftp://a:b:c@d@e",
        "passwords x ://a/b:c@",
    ]
    upload = config("r1", "\r\n".join(lines))
    intent = (
        "keyString: [&a made-up, 7, 1.5, true, '']\nkey: {string: x}\nb: {Secret2: *a}"
    )
    source = write_tables(
        tmp_path / "tables",
        config_files=[upload, config("r2", None)],
        intent_files=file_rows(
            {"notes": intent, "broken": "secret: [", "empty": "", "null": None}
        ),
        inventory_files=file_rows({"inv/hosts.yaml": "r1: {url: 'x://u:made-up@h'}"}),
    )
    config_file_key = "config_files", str(upload["config_id"])
    assert_same_rows(
        ingestion.credential_scan(spark, source, tmp_path / "out"),
        [
            (*config_file_key, "2", "line", 3),
            (*config_file_key, "3", "line", 2),
            (*config_file_key, "4", "url", 1),
            ("intent_files", "notes", "keyString[0]", "field", 3),
            ("intent_files", "notes", "keyString[1]", "field", 2),
            ("intent_files", "notes", "b.Secret2", "field", 3),
            ("intent_files", "broken", None, "unscanned", None),
            ("inventory_files", "inv/hosts.yaml", "r1.url", "url", 3),
        ],
    )
    assert "made-up" not in read_stored_text(tmp_path / "out")


def test_folder_scan_detects_deeply_nested_credentials_with_custom_markers(
    spark, tmp_path
):
    tree = {
        "site.yml": "password: x",
        "r1/r1.yml": f"apiToken: {'[' * 40}made-up{']' * 40}",
    }
    source = Locations(intent=write_tree(tmp_path / "site", tree))
    findings = ingestion.credential_scan(spark, source, markers=["api token"])
    location = "apiToken" + "[0]" * 40
    assert collect_rows(findings) == [
        ("intent_files", "yml/r1/r1.yml", location, "field", 1)
    ]
    with pytest.raises(ValueError, match="letter"):
        ingestion.credential_scan(spark, source, markers=["7"])
