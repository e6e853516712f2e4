"""Tests that the fast path for block-style YAML matches the full parser exactly.

All inputs are synthetic, and many are deliberately corrupted.
"""

import json
import random

import pytest
import yaml

from netsieve.functions import yaml_blocks, yaml_spelling, yaml_text
from tests.support.tables import read_rows

KEYS = [
    "a",
    "b",
    "c",
    "mtu",
    "Gi0/1.5",
    "é",
    "x_é",
    "true",
    "True",
    "null",
    "1",
    "k" * 1100,
]
VALUES = [
    None,
    True,
    -7,
    1.5,
    "",
    "x",
    "a b",
    "10.0.0.1",
    "Süd 📡",
    "a: b",
    "a #b",
    "010",
    [],
    {},
]
NOISE = [
    *" \n\t\r:#-\"'\\&*?!|>%@`,[]{}~.+0e\x00\x7f\x85\xa0\u2028\u3000\ufeff\uffff",
    *[
        "  ",
        "- ",
        ": ",
        " #",
        "\r\n",
        "\n\n",
        "\n---\n",
        "\n...\n",
        "\n# note\n",
        "\n  ",
        "\n- ",
    ],
    *[
        "a: 1\n",
        "  b:\n",
        '"x y"',
        " &m.1",
        " *m",
        " ?x",
        " :x",
        "0x1F",
        ".inf",
        "1e3",
        "NULL",
    ],
]


def random_tree(rng: random.Random, depth: int):
    node_type = rng.choice(["mapping", "list", "scalar"]) if depth else "scalar"
    if node_type == "scalar":
        return rng.choice(VALUES)
    return (
        mapping(rng, depth)
        if node_type == "mapping"
        else [random_tree(rng, depth - 1) for _ in range(2)]
    )


def mapping(rng: random.Random, depth: int) -> dict:
    keys = rng.sample(KEYS if rng.random() < 0.1 else KEYS[:5], rng.randint(1, 3))
    return {key: random_tree(rng, depth - 1) for key in keys}


def random_corrupted_yaml(rng: random.Random) -> str:
    dump_options = {"indent": rng.choice([2, 4]), "explicit_start": rng.random() < 0.5}
    text = yaml.safe_dump(
        mapping(rng, rng.randint(1, 4)), allow_unicode=True, **dump_options
    )
    text = text.replace("'", rng.choice(['"', '"', ""])).replace(
        " null", rng.choice(["", " null"])
    )
    for _ in range(rng.randint(0, 3)):
        offset = rng.randrange(len(text) + 1)
        text = (
            text[:offset]
            + rng.choice(["", rng.choice(NOISE)])
            + text[offset + rng.randint(0, 2) :]
        )
    return text


def assert_decoding_matches_parser(texts: list[str], monkeypatch) -> None:
    fast_path_results = list(map(yaml_text.decode_text, texts))
    assert sum(bool(yaml_blocks.to_json(text, str)) for text in texts) > len(texts) / 5
    monkeypatch.setattr(yaml_blocks, "to_json", lambda *args: None)
    for text, decoded in zip(texts, fast_path_results, strict=True):
        assert decoded == yaml_text.decode_text(text), text


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "  # note\n\n"])
def test_common_block_style_uses_fast_path(monkeypatch, line_end):
    text = (
        "# lab\n---\ninterfaces:\n- name: Vlan 1\n  mtu: 01500\n  ospf:\n      area: 0.0.0.1\n"
        '-   name: "Süd: #2"\n    keys:\n      - true\n      - []\n    mask:\nospf:\n'
    )
    monkeypatch.delattr(yaml_spelling, "loader")
    doc, *rest = yaml_text.decode_text(text.replace("\n", line_end))
    first_interface = {"name": "Vlan 1", "mtu": 1500, "ospf": {"area": "0.0.0.1"}}
    second_interface = {"name": "Süd: #2", "keys": [True, []], "mask": None}
    assert json.loads(doc) == {
        "interfaces": [first_interface, second_interface],
        "ospf": None,
    }
    assert rest == [None, True, []]


@pytest.mark.parametrize(
    "text",
    [
        *[
            "",
            "\n",
            "---\n",
            "- a",
            "a",
            "a: 1\na: 2",
            "true: 1\nTrue: 2",
            "a: 1\n---\nb: 2",
        ],
        *[
            "a: b\n  c",
            "a: b\n  - c",
            "a: 1\n b: 2",
            " a: 1\nb: 2",
            "a:\n  - b\n  c: 1",
            "a:\n-",
        ],
        *[
            "a:1",
            'a: "b"#c',
            'a: "b\\n"',
            "a: b: c",
            "a: &x 1",
            "a:\t1",
            "a: 1\rb: 2",
            "a: \x00",
        ],
    ],
)
def test_invalid_or_unsupported_syntax_falls_back_to_full_parser(text):
    assert yaml_blocks.to_json(text, str) is None


def test_fast_path_matches_parser_on_corrupted_yaml(monkeypatch):
    rng = random.Random(1)
    assert_decoding_matches_parser(
        [random_corrupted_yaml(rng) for _ in range(10_000)], monkeypatch
    )


def test_fast_path_matches_parser_on_sample_files(sample_fleet, monkeypatch):
    texts = [row["text"] or "" for row in read_rows(sample_fleet, "intent_files")]
    assert_decoding_matches_parser(texts, monkeypatch)
