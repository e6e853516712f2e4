"""Test column functions against the standard library and hand-computed expected values."""

import ipaddress
import json
import random
from datetime import date

import pytest
import yaml
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netsieve.functions import (
    arrays,
    config_text,
    ipv4,
    json_text,
    render,
    times,
    yaml_text,
)
from netsieve.functions.ipv4 import Subnet
from netsieve.operators.configs import extract_interfaces
from netsieve.schemas import SCHEMAS
from netsieve.small_tables import create_small_df
from tests.support.odd_fleet import BAD_ADDRESSES
from tests.support.tables import at, collect_rows


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to values and collects the results."""

    def apply(function, values, data_type="string"):
        df = create_small_df(spark, [(value,) for value in values], f"it {data_type}")
        return [row[0] for row in collect_rows(df.select(function(F.col("it"))))]

    return apply


def test_ipv4_functions_match_stdlib_at_range_boundaries(evaluate):
    ranges = [
        *ipv4.PRIVATE_RANGES,
        *ipv4.PUBLIC_EXCEPTIONS,
        ipv4.SHARED_RANGE,
        "224.0.0.0/4",
    ]
    bounds = [
        int(ipaddress.IPv4Network(cidr)[index]) for cidr in ranges for index in (0, -1)
    ]
    addresses = [
        ipaddress.IPv4Address((bound + offset) % 2**32)
        for bound in bounds
        for offset in (-1, 0, 1)
    ]

    def describe_address(text):
        number = ipv4.to_number(text)
        return F.struct(
            number,
            ipv4.to_text(number),
            ipv4.is_private(number),
            ipv4.is_public(number),
        )

    expected = [(int(ip), str(ip), ip.is_private, ip.is_global) for ip in addresses]
    assert evaluate(describe_address, map(str, addresses)) == expected


def test_malformed_addresses_return_null(evaluate):
    assert set(
        evaluate(ipv4.to_number, [*BAD_ADDRESSES, None, "1.1.1.1.1", "+1.1.1.1"])
    ) == {None}
    cidrs = [
        "10.0.0.0",
        "10.0.0.0/33",
        "10.0.0.0/08",
        "10.0.0.0/-1",
        "10.0.0.0/8/8",
        "x/8",
        None,
    ]
    assert set(evaluate(lambda text: Subnet.parse(text).text, cidrs)) == {None}


def test_subnet_functions_handle_all_prefix_lengths(evaluate):
    subnets = [
        ipaddress.IPv4Network(("201.77.190.171", n), strict=False) for n in range(33)
    ]
    cidrs = evaluate(
        lambda mask: ipv4.to_cidr(F.lit("201.77.190.171"), mask),
        [str(subnet.netmask) for subnet in subnets],
    )
    assert cidrs == [f"201.77.190.171/{n}" for n in range(33)]
    assert evaluate(lambda text: Subnet.parse(text).text, cidrs) == list(
        map(str, subnets)
    )
    assert all(
        evaluate(ipv4.is_host_mask, [str(subnet.hostmask) for subnet in subnets])
    )
    supernet = Subnet.literal("201.77.0.0/16")
    assert evaluate(lambda text: Subnet.parse(text).within(supernet), cidrs) == [
        n >= 16 for n in range(33)
    ]


@pytest.mark.parametrize(
    "cidr", ["172.16.0.1/16", "172.16.0.0", "172.16.0.0/255.255.0.0", "", None]
)
def test_subnet_literal_rejects_invalid_cidr(spark, cidr):
    with pytest.raises(ValueError):
        Subnet.literal(cidr)


def test_index_lookups_match_linear_scan_across_array_lengths(evaluate):
    rng = random.Random(0)
    lists = [
        None,
        *([rng.choice([None, *"abcdefg"]) for _ in range(n)] for n in range(70)),
    ]

    def run_lookups(items):
        index = arrays.index_by(items, lambda item: item)
        key = F.lit("d")
        lookups = [arrays.look_up, arrays.look_up_all, arrays.is_repeated]
        return F.struct(
            *[function(index, key).alias(function.__name__) for function in lookups]
        )

    positions = [
        tuple(i for i, item in enumerate(items or ()) if item == "d") for items in lists
    ]
    expected = [
        (min(matches, default=None), matches, len(matches) > 1) for matches in positions
    ]
    assert evaluate(run_lookups, lists, "array<string>") == expected


def test_date_and_week_truncation_use_utc(evaluate):
    timestamps = [at(), at(microseconds=-1), at(days=-30000, hours=1)]
    assert evaluate(times.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(times.utc_week, timestamps[:2], "timestamp") == [
        date(2025, 3, 3),
        date(2025, 2, 24),
    ]


def test_json_parsing_preserves_numeric_types(evaluate):
    cases = {
        "1500": "integer",
        "1500.0": "float",
        "15e2": "float",
        '"1500.0]"': "string",
    }
    cases |= {str(2**70): "integer", f"{2**70}.0": "float", "-" + "9" * 50: "integer"}
    cases |= {"0." + "9" * 50: "float", f'"{"9" * 50},"': "string"}

    def get_json_type(text):
        value = json_text.parse_document(text)["a"]
        return json_text.json_type(value, json_text.cast_to_string(value))

    docs = [f'{{"before": "x\\"1.5", "a": {number} }}' for number in cases]
    assert evaluate(get_json_type, docs) == list(cases.values())


@pytest.mark.parametrize(
    ("scalar", "value"),
    [
        *[
            (text, text)
            for text in ["yes", "off", "1:30", "2024-11-05", "1_000", "0b1", "TRue"]
        ],
        *[
            (text, 1500)
            for text in ["1500", "+01500", "0x5dc", "0o2734", "!!int '1500'"]
        ],
        *[(text, 1500.0) for text in ["1500.0", "1500.", "15e2", "!!float 1500"]],
        *[(text, "1500") for text in ['"1500"', "!!str 1500", "|-\n 1500"]],
        *[(f"x{chr(code)}y", f"x{chr(code)}y") for code in (0x85, 0x2028)],
        *[
            ("~", None),
            ("", None),
            ("''", ""),
            ("TRUE", True),
            ("-.inf", float("-inf")),
        ],
    ],
)
def test_yaml_scalars_follow_core_schema(scalar, value):
    decoded = json.loads(yaml_text.decode_text(f"a: {scalar}")[0])["a"]
    assert (decoded, type(decoded)) == (value, type(value))


def test_yaml_errors_do_not_leak_content():
    # Each invalid document contains a fake secret that must not appear in the error.
    texts = [
        "a: *hush",
        "hush: 1\nhush: 2",
        'a: "hush\\q"',
        "hush",
        "a: &hush [*hush]",
        "a: hush\x00",
    ]
    for doc, error, *_ in map(yaml_text.decode_text, texts):
        assert doc is None and error and "hush" not in error


def test_duplicate_key_line_numbers_count_only_line_feeds():
    assert yaml_text.decode_text("a: 1\rb: 2\r\na: 3\nc: {d: 1, d: 2, d: 3}")[3] == [
        2,
        3,
    ]


def test_yaml_alias_bomb_is_rejected():
    levels = [f"l{n}: &l{n} [{', '.join([f'*l{n - 1}'] * 9)}]" for n in range(1, 30)]
    assert "expand" in yaml_text.decode_text("\n".join(["l0: &l0 boom", *levels]))[1]


_WORDS = st.text("abc :#-'\"é\n \x85", max_size=6)
_TREES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False) | _WORDS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_WORDS, children, max_size=3),
)


@settings(database=None, derandomize=True, deadline=None)
@given(st.dictionaries(_WORDS, _TREES, max_size=3), st.booleans())
def test_yaml_round_trip(tree, flow_style):
    doc, *_ = yaml_text.decode_text(yaml.safe_dump(tree, default_flow_style=flow_style))
    assert json.loads(doc) == tree


def test_lines_split_only_on_line_feeds(evaluate):
    texts = [None, "", "\n", "a", "a\r\nb\r\n", "a\rb c\n\nd\r"]
    expected = [(), (), ("",), ("a",), ("a", "b"), ("a\rb c", "", "d\r")]
    assert evaluate(config_text.lines, texts) == expected


def test_large_config_is_fully_parsed(spark):
    n = 30_000
    blocks = "".join(f"interface Vlan {i}\n mtu {i}\n shutdown\n" for i in range(n))
    text = (
        blocks
        + "interface Vlan0\n"
        + " ip helper-address 10.0.0.1\n" * n
        + " no shutdown"
    )
    df = extract_interfaces(
        create_small_df(spark, [(text,)], "text string").repartition(1)
    )
    assert tuple(
        df.agg(F.count("*"), F.sum("mtu"), F.count_if("admin_up")).first()
    ) == (
        n,
        sum(range(n)),
        1,
    )


def test_template_blocks_can_be_overridden(spark):
    device_df = create_small_df(
        spark,
        [("r1", "lab", None, None, [], "")],
        SCHEMAS["device_intent"] + ", domain string",
    )
    blocks = {name: f"<{name}>" for name in render.REPLACEABLE_BLOCKS}
    blocks["login"] = F.concat(F.lit("<login "), "host", F.lit(">"))
    default, custom = device_df.select(
        render.device_config(), render.device_config(blocks)
    ).first()
    assert "username" not in default and "ip domain name" not in default
    assert [line for line in custom.split("\n") if line.startswith("<")] == [
        *[
            "<services>",
            "<login r1>",
            "<interfaces>",
            "<ospf>",
            "<keychains>",
            "<bgp>",
            "<alias>",
        ]
    ]
    with pytest.raises(ValueError, match="banner"):
        render.device_config({"banner": "hello"})
