"""DDL schemas for the fleet tables and design sections."""

SECTION_TYPES = {
    "interfaces": """array<struct<name: string, ipv4: string, mask: string, mtu: bigint,
        description: string, enabled: boolean, ospf_config: struct<area: string, net_type: string,
        cost: bigint, priority: bigint, key_chain: string>>>""",
    "ospf": """struct<rid: string, ref_band: bigint, no_passives: array<struct<name: string>>,
        ttl_sec_all: boolean, nets: array<struct<ip: string, area: string>>>""",
    "keychains": """array<struct<chainname: string, description: string,
        keys: array<struct<keyid: bigint, key_string: string, crypto_algorithm: string>>>>""",
}

SCHEMAS = {
    "inventory_hosts": """host string, host_pos bigint, network string, hostname string,
        port bigint, platform string, group_names array<string>, conf_sections array<string>,
        site string, device_role string, device_type string, vars map<string, string>""",
    "inventory_groups": "group_name string, parents array<string>, vars map<string, string>",
    "inventory_files": "file_path string, modified_at timestamp, text string",
    "intent_files": "file_path string, text string",
    "section_docs": """submission_id bigint, host string, section string, submitted_at timestamp,
        doc string""",
    "device_intent": "host string, network string, "
    + ", ".join(
        f"{section} {data_type}" for section, data_type in SECTION_TYPES.items()
    ),
    "field_rules": """rule_path string, section string, value_type string, required boolean,
        min_value bigint, max_value bigint, min_length bigint, max_length bigint""",
    "allowed_values": "vocabulary string, term string",
    "schema_files": "file_path string, text string",
    "address_policies": "policy_id string, prefix string, supernet string",
    "config_files": """config_id bigint, network string, snapshot string, uploaded_at timestamp,
        file_name string, text string""",
    "interface_readings": """reading_id bigint, network string, host string, interface string,
        polled_at timestamp, received_at timestamp, active boolean, admin_up boolean,
        all_prefixes array<string>, bandwidth double, description string, mtu bigint,
        primary_address string, primary_network string, speed double""",
}
