"""Generate a small random device fleet from edge-case values.

All data is synthetic, including the secrets and the malformed documents.
"""

import json
import random

import yaml

from tests.support.tables import at

HOSTS = [f"site-r{n}" for n in range(22)] + [
    "a_r1",
    "a_r1_ospf",
    "Upper-R2",
    "zürich",
    "hub",
]
NETWORKS = ["north", "south", "007"]
GROUPS = ["core", "edge", "lab", "loop-a", "loop-b", "managed", "defaults"]
SECTIONS = ["interfaces", "ospf", "keychains"]
INTERFACE_NAMES = [
    *[
        "Loopback0",
        "Loopback 0",
        "Loopback1",
        "loopback2",
        "Tunnel0",
        "TUNNEL12",
        "Vlan1",
    ],
    *[
        "GigabitEthernet0/0",
        "GigabitEthernet 0/1",
        "TenGigabitEthernet0/0",
        "FastEthernet0/0",
    ],
    *["G_g%1", ""],
]
ADDRESSES = [
    *[f"10.0.0.{n}" for n in (0, 1, 2, 5, 6, 9, 13, 17, 33, 129)],
    *[f"172.16.{n}" for n in ("0.0", "0.1", "0.2", "1.1", "128.1", "255.255")],
    *[
        "172.17.0.0",
        "0.0.0.0",
        "255.255.255.255",
        "100.64.0.1",
        "192.0.0.9",
        "224.0.0.5",
    ],
]
BAD_ADDRESSES = [
    "010.0.0.1",
    "256.1.1.1",
    "1.2.3",
    " 10.0.0.1",
    "10.0.0.1\n",
    "::1",
    "",
    "١.1.1.1",
]
MASKS = ["255.255.255.252"] * 4 + [
    *[
        "255.255.255.255",
        "255.255.255.254",
        "255.255.255.248",
        "255.255.255.0",
        "255.255.128.0",
    ],
    *["255.255.0.0", "128.0.0.0", "0.0.0.0", "0.0.0.255", "255.0.255.0", "24"],
]
AREAS = [
    "0",
    "0",
    "0.0.0.0",
    "0.0.0.0",
    "1",
    "0.0.0.1",
    "4294967295",
    "4294967296",
    "-1",
    " 1",
    "x",
]
TEXTS = [
    "uplink",
    " padded  ",
    "",
    " ",
    "x",
    "🙂🙂",
    "y" * 40,
    "z" * 41,
    'a "b", c\\',
    "1.5]",
]
SCALARS = [
    *[
        None,
        True,
        False,
        0,
        -1,
        999,
        1000,
        9000,
        9001,
        2**32,
        2**63,
        -(10**45),
        10**45,
        1500.0,
    ],
    *[
        1.5,
        1e20,
        "1500",
        "true",
        "10.0.0.1",
        "MD5",
        " md5",
        [],
        {},
        [1, [2]],
        {"name": {"a": None}},
    ],
]
CONFIG_HEADERS = [
    *[f"interface {name}" for name in INTERFACE_NAMES],
    *[
        "interface  Loopback  0 ",
        "Interface Loopback0",
        "router ospf 1",
        "router  ospf 1 ",
    ],
    *[
        "router ospf 10",
        "line vty 0 4",
        "line vty 0 4 5",
        "!",
        "",
        "! ip ssh version 2",
        "end",
    ],
    *[
        "ip ssh  version 2",
        "no ip domain lookup",
        "route-map steer permit 10",
        "route-map",
    ],
    *[
        "access-list 7 deny any",
        "ip access-list extended guard",
        "key chain kc",
        "\tmtu 9000",
    ],
    *["username demo secret made-up", "hostname", "hostname a b", "ntp server {a} {}"],
]
CONFIG_BODY = [
    *[
        "shutdown",
        "no shutdown",
        "no  shutdown ",
        "shutdown now",
        "mtu 9000",
        "mtu 01400",
        "",
    ],
    *[
        "mtu 1234567890",
        "ip mtu 1400",
        "speed 100",
        "speed auto",
        "bandwidth 64",
        "description",
    ],
    *[
        "description  two  words ",
        "description no shutdown",
        "description a\rb",
        "hostname inner",
    ],
    *[
        "ip address dhcp",
        "no ip address",
        "ip address 10.0.0.1 0.0.0.255",
        "logging synchronous",
    ],
    *[
        "transport input ssh",
        "transport input ssh telnet",
        "maximum-paths 16",
        "! note",
    ],
    *[
        "passive-interface default",
        "ip policy route-map steer",
        "ip policy route-map steer now",
    ],
    *[
        "redistribute static route-map  Steer",
        "redistribute route-map other",
        "access-class 7 in",
    ],
    *[
        "ip access-group guard",
        "match ip address 7 guard  7",
        "match ip address prefix-list p",
    ],
    *["ip ospf authentication key-chain kc", "key-string made-up", "ip ssh version 2"],
]
ROUTING_CONFIG = """\
hostname gateway
interface Vlan1
 ip address 10.0.0.1 255.255.255.252
 ip address 10.0.1.1 255.255.255.0 secondary
interface Vlan2
 ip address 10.0.0.9 255.255.255.0
 shutdown
ip route 0.0.0.0 0.0.0.0 10.0.0.2
ip route 10.1.0.0 255.255.0.0 10.0.1.200 name spare
ip route 10.2.0.0 255.255.0.0  10.0.0.10
ip route 10.3.0.0 255.255.0.0 10.9.9.9
ip route 10.3.0.0 255.255.0.0 10.9.9.9
ip route 10.4.0.0 255.255.0.0 Null0
"""
BROKEN_YAML = [
    *[None, "", "\n", "# only a note\n", "- a\n"],
    *["a: [1, 2\n", "a: 1\n---\nb: 2\n", "a: *nowhere\n"],
    *[
        "---\nospf:\n  rid: 1\n  rid: 2\nospf: 3\n",
        "\n# note \n\t\nospf: {rid: 0x5dc}\t",
        "--- {}",
    ],
    *[
        "---\r\nospf:\r\n  rid: 01500 \r\n  ttl_sec_all: yes\r\n",
        f"---\nospf: {'é' * 75}\n",
    ],
    "interfaces:\n- &it {enabled: True, mtu: 0o2734, name: 1:30, description: 2024-11-05}\n- *it\n",
]
BROKEN_JSON = [
    *[
        None,
        "",
        "null",
        "[]",
        "{}",
        " {} ",
        '{"ospf":{}} x',
        '{"ospf":{}}]',
        '{"ospf":{}},{}',
    ],
    *['{"ospf":1,"ospf":2}', "{'ospf':{}}", '{"ospf":{"rid":01}}'],
    *['{"ospf":{"rid":NaN}}', '{"a":"'],
    *[
        '{"ospf.rid":1,"ospf":{"rid":15e2,"nets[]":{}}}',
        '{"\\u006fspf" : {"rid": 1.0 }, "": -0}',
    ],
    '{"deep":' + "[" * 23 + "1" + "]" * 23 + "}",
]


def authentication_designs() -> list[dict]:
    """Return router designs for three subnets, with matching OSPF keys only on the first."""
    keys_by_address = {
        "10.9.0.1": [(1, "made-up-a", "md5"), (2, "made-up-b", "MD5")],
        "10.9.0.2": [(2, "made-up-b", "md5")],
        "10.9.1.1": [(1, "made-up-a", None)] * 2,
        "10.9.1.2": [(1, "made-up-a", None)],
        "10.9.1.3": [(2, "made-up-a", None)],
        "10.9.2.1": [(1, None, "md5")],
        "10.9.2.2": [(1, None, "md5")],
    }

    def make_key(key_id: int, secret: str | None, algorithm: str | None) -> dict:
        return {"keyid": key_id, "key_string": secret, "crypto_algorithm": algorithm}

    interface = {"name": "Vlan1", "mask": "255.255.255.0", "enabled": True}
    ospf_config = {"area": "9", "key_chain": "kc"}
    return [
        {
            "host": f"signer-{index}",
            "network": NETWORKS[0],
            "interfaces": [{**interface, "ipv4": address, "ospf_config": ospf_config}],
            "ospf": {"no_passives": [{"name": "Vlan1"}]},
            "keychains": [
                {"chainname": "kc", "keys": [make_key(*key) for key in keys]}
            ],
        }
        for index, (address, keys) in enumerate(keys_by_address.items())
    ]


class EdgeCaseFleetGenerator:
    """Generates all input tables from a single seed. The caller supplies the validation rules."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.network = {host: self.pick(NETWORKS[:1] * 2 + NETWORKS) for host in HOSTS}

    def pick(self, options, null_rate: float = 0.0):
        return None if self.random.random() < null_rate else self.random.choice(options)

    def some(self, factory, max_size: int, null_rate: float = 0.0):
        if self.random.random() < null_rate:
            return None
        return [
            self.pick([factory()], null_rate)
            for _ in range(self.random.randint(0, max_size))
        ]

    def address(self, null_rate: float = 0.05):
        return self.pick(ADDRESSES * 4 + BAD_ADDRESSES, null_rate)

    def cidr(self):
        lengths = ["30"] * 12 + [
            "32",
            "32",
            "31",
            "29",
            "29",
            "24",
            "17",
            "16",
            "15",
            "0",
            "33",
            "08",
        ]
        return self.pick(
            [f"{self.address(0)}/{self.pick(lengths)}"] * 20 + ["10.0.0.0", None]
        )

    def time(self):
        day = self.pick([0, 0, 0, 6, 7, 15, 22])
        minute = self.pick([0, 10, 20, 30, 40, 60, 1439])
        return at(days=day, minutes=minute, microseconds=self.pick([0, 0, 0, 1]))

    def variables(self):
        names = self.random.sample(
            ["domain", "ntp", "tier", "Tier"], self.pick([0, 1, 2])
        )
        return self.pick(
            [{name: self.pick(["a.test", "b.test", "c", ""], 0.2) for name in names}],
            0.1,
        )

    def design(self, null_rate: float) -> dict:
        def pick(options):
            return self.pick(options, null_rate)

        def make_interface():
            ospf_config = {
                "area": pick(AREAS),
                "net_type": pick(["broadcast", "Point-To-Point", "non-broadcast"]),
                "cost": pick([-1, 0, 1, 2, 3, 10, 1001]),
                "priority": pick([0, 255]),
                "key_chain": self.pick(["kc", "KC", "other"], 0.5),
            }
            return {
                "name": pick(INTERFACE_NAMES),
                "ipv4": self.address(null_rate),
                "mask": pick(MASKS),
                "mtu": pick([1500, 1500, 9000, 0]),
                "description": pick(
                    TEXTS + [f"link to  {self.pick(HOSTS)}"] * 9 + ["link to x"]
                ),
                "enabled": pick([True] * 5 + [False]),
                "ospf_config": pick([ospf_config]),
            }

        def make_key():
            return {
                "keyid": pick([0, 1, 2]),
                "key_string": pick(
                    [f"made-up-{n}" for n in range(25)] + ["made-up"] * 9
                ),
                "crypto_algorithm": pick(["MD5", "hmac-sha-1", "hmac-sha-256"]),
            }

        def make_keychain():
            name = pick(["kc", "kc", "other"])
            keys = self.some(make_key, 3, null_rate)
            return {"chainname": name, "description": pick(TEXTS), "keys": keys}

        ospf = {
            "rid": pick(["10.0.0.1", "167772161", "10.0.0.2", "1.2.3", *AREAS]),
            "ref_band": pick([1000, 20000]),
            "no_passives": self.some(
                lambda: {"name": pick(INTERFACE_NAMES)}, 18, null_rate
            ),
            "ttl_sec_all": pick([True, False]),
            "nets": self.some(
                lambda: {"ip": self.address(null_rate), "area": pick(AREAS)},
                12,
                null_rate,
            ),
        }
        return {
            "interfaces": self.some(make_interface, 9, null_rate),
            "ospf": pick([ospf]),
            "keychains": self.some(make_keychain, 3, null_rate),
        }

    def mutated(self, value, rate: float):
        if self.random.random() < rate:
            return self.pick(SCALARS)
        if isinstance(value, list):
            return [self.mutated(item, rate) for item in value]
        if not isinstance(value, dict):
            return value
        renamed = {
            key.upper() if self.random.random() < rate else key: item
            for key, item in value.items()
        }
        return {key: self.mutated(item, rate) for key, item in renamed.items()}

    def document(self, section: str) -> dict:
        valid_sections = {
            "interfaces": [
                {"name": "Loopback 0", "ipv4": 7, "enabled": True, "ospf_config": {}}
            ],
            "ospf": {"rid": self.pick([0, "10.0.0.1"]), "ref_band": 1500, "nets": []},
            "keychains": [
                {
                    "chainname": "kc",
                    "keys": [
                        {
                            "keyid": 2**63,
                            "key_string": "made-up",
                            "crypto_algorithm": "MD5",
                        }
                    ],
                }
            ],
        }
        return self.pick(
            [{section: valid_sections[section]}] * 3
            + [{section: self.mutated(valid_sections[section], 0.15)}] * 2
            + [{section: self.mutated(self.design(0.02)[section], 0.1)}]
        )

    def yaml_text(self, tree) -> str | None:
        options = {
            "default_flow_style": self.pick([False, None]),
            "sort_keys": self.pick([True, False]),
        }
        text = yaml.safe_dump(tree, allow_unicode=True, explicit_start=True, **options)
        return self.pick([text] * 6 + [self.pick(BROKEN_YAML)])

    def config_text(self, host: str) -> str | None:
        lines = self.pick(
            [[f"hostname {host}"]] * 5
            + [[], [" access-class 9", f"hostname  {host.upper()} "]]
        )[:]
        for _ in range(self.random.randint(0, 16)):
            lines.append(self.pick(CONFIG_HEADERS))
            for _ in range(self.random.randint(0, 6)):
                address = f"ip address {self.address(0)} {self.pick(MASKS)}"
                body = self.pick(
                    CONFIG_BODY + [address] * 9 + [f"{address} secondary"] * 3
                )
                lines.append(self.pick([" ", " ", "   "]) + body)
        newline = self.pick(["\n", "\n", "\r\n"])
        return self.pick(
            [newline.join(lines) + self.pick(["", newline])] * 15 + ["", None]
        )

    def inventory_entry(self) -> dict:
        data = {
            "site": "x",
            "role": "core",
            "type": "router",
            "domain": "d.test",
            "conf_sections": SECTIONS[:],
        }
        entry = {
            "hostname": self.address(),
            "port": 22,
            "username": "demo-user",
            "password": "made-up",
        }
        return self.mutated(
            {**entry, "platform": "ios", "groups": ["lab", "lab"], "data": data}, 0.15
        )

    def inventory_tables(self) -> dict[str, list[dict]]:
        hosts = [
            {
                "host": host,
                "host_pos": self.random.randint(-3, 40),
                "network": self.pick([self.network[host]], 0.1),
                "hostname": self.address(),
                "port": self.pick([22], 0.3),
                "group_names": self.some(lambda: self.pick([*GROUPS, "gone"]), 3, 0.1),
                "conf_sections": self.some(
                    lambda: self.pick([*SECTIONS * 3, "bgp", "OSPF"]), 6, 0.1
                ),
                "site": self.pick(["one", " One ", "two", ""], 0.2),
                "device_role": self.pick(["core", "edge", "unknown"], 0.2),
                "vars": self.variables(),
            }
            for host in HOSTS[1:]
        ]
        groups = [
            {
                "group_name": name,
                "parents": self.some(lambda: self.pick([*GROUPS, "gone"]), 3, 0.1),
                "vars": self.variables(),
            }
            for name in GROUPS
        ]
        files = []
        for index in range(20):
            kind = self.pick(
                ["hosts", "hosts", "hosts", "groups", "defaults", "other-hosts"]
            )
            entries_by_name = {
                self.pick([*HOSTS, "new-1", "new-2", 12]): self.inventory_entry()
                for _ in range(5)
            }
            tree = self.inventory_entry() if kind == "defaults" else entries_by_name
            files.append(
                {
                    "file_path": f"inv/{index}/{kind}.yaml",
                    "modified_at": self.time(),
                    "text": self.yaml_text(tree),
                }
            )
        files.append(
            {"file_path": "inv/cut/hosts.yaml", "modified_at": at(), "text": "r1: ["}
        )
        return {
            "inventory_hosts": hosts,
            "inventory_groups": groups,
            "inventory_files": files,
        }

    def intent_files(self) -> list[dict]:
        texts = {
            f"yml/stray/{index}.yml": text for index, text in enumerate(BROKEN_YAML)
        }
        texts |= {
            "yml/hub/old/hub_ospf.yml": "a: 1",
            "yml/hub/hub_.yml": "a: 1",
            "notes.txt": "x",
        }
        for host in HOSTS:
            combined = {}
            for section in self.random.sample(SECTIONS, self.pick([2, 3, 3, 3])):
                document = self.document(section)
                texts[f"yml/{host}/{host}_{section}.yml"] = self.yaml_text(document)
                combined |= self.pick([document, document, self.document(section), {}])
            if self.pick([True, False]):
                texts[f"yml/{host}/{host}.yml"] = self.yaml_text(combined)
        return [{"file_path": path, "text": text} for path, text in texts.items()]

    def section_docs(self) -> list[dict]:
        sampled_sections = [self.pick(SECTIONS) for _ in range(150)]
        docs = [
            (section, json.dumps(self.document(section), indent=self.pick([None, 1])))
            for section in sampled_sections
        ]
        docs += [("ospf", text) for text in BROKEN_JSON] + [
            ("bgp", '{"bgp":[1]}'),
            ("OSPF", "{"),
        ]
        rows = [
            {
                "submission_id": n,
                "host": self.pick(HOSTS[-12:]),
                "section": section,
                "submitted_at": self.time(),
                "doc": doc,
            }
            for n, (section, doc) in enumerate(docs)
        ]
        return rows + self.random.choices(rows, k=30)

    def config_files(self) -> list[dict]:
        rows, texts = [], {}
        for snapshot, day in [
            ("old", 0),
            ("a/b", 1),
            ("old", 2),
            ("tie", 3),
            ("new", 3),
            ("a/b", 0),
        ]:
            for host in self.random.sample(HOSTS, 20):
                if host not in texts or self.pick([True, False]):
                    texts[host] = self.config_text(host)
                text = texts[host] and texts[host] + self.pick(
                    ["", "\n! saved  \n", "\n mtu 1400"]
                )
                upload = {
                    "network": self.network[host],
                    "snapshot": snapshot,
                    "uploaded_at": at(days=day),
                }
                rows.append(
                    {
                        **upload,
                        "file_name": host + self.pick([".conf", ".old.cfg", ""]),
                        "text": text,
                    }
                )
        self.random.shuffle(rows)
        latest_upload = {
            "network": NETWORKS[0],
            "snapshot": "new",
            "uploaded_at": at(days=3),
        }
        rows.append(
            {**latest_upload, "file_name": "gateway.conf", "text": ROUTING_CONFIG}
        )
        return [{"config_id": config_id, **row} for config_id, row in enumerate(rows)]

    def readings(self) -> list[dict]:
        rows = []
        for reading_id in range(700):
            host, interface = self.pick(
                [(self.pick(HOSTS), self.pick(INTERFACE_NAMES[:9]))] * 2
                + [("hub", self.pick(INTERFACE_NAMES[:1] * 9 + INTERFACE_NAMES))]
            )
            polled_at, prefix = self.time(), self.cidr()
            rows.append(
                {
                    "reading_id": reading_id,
                    "network": self.pick([self.network[host]] * 30 + NETWORKS),
                    "host": host,
                    "interface": interface,
                    "polled_at": polled_at,
                    "received_at": polled_at
                    + (at(hours=self.pick([-1, 0, 0, 24, 24.001])) - at()),
                    "active": self.pick([True, True, False], 0.1),
                    "admin_up": self.pick([True] * 6 + [False], 0.1),
                    "all_prefixes": self.pick([[prefix], self.some(self.cidr, 3, 0.2)]),
                    "bandwidth": self.pick(
                        [1e9, 64e3, -1.0, float("nan"), float("inf")], 0.1
                    ),
                    "description": self.pick(["uplink"] * 5 + [""], 0.1),
                    "mtu": self.pick([1500] * 4 + [9000, 576], 0.1),
                    "primary_address": self.pick([prefix, "10.0.0.1/30"]),
                    "primary_network": prefix,
                }
            )
        return rows + self.random.choices(rows, k=50) + rows[:1] * 200

    def tables(
        self, field_rules, allowed_values, schema_files
    ) -> dict[str, list[dict]]:
        policies = [
            {
                "policy_id": policy_id,
                "prefix": self.pick(["", "Loop", "Gig", "G_g%", "T"], 0.1),
                "supernet": supernet,
            }
            for policy_id, supernet in {
                "": "10.0.0.0/29",
                "007": "172.16.0.0/16",
                "a/b=c": "172.16.0.0/16",
                "all": "0.0.0.0/0",
                "one": "10.0.0.1/32",
                "host-bits": "10.0.0.1/24",
                "too-long": "10.0.0.0/33",
                "none": None,
            }.items()
        ]
        edge_case_schema = """
            a: {type: list, required: "true", min: 1.5, max: 0x10, schema: {type: list, schema: {}}}
            b: {type: dict, required: true, schema: {type: {type: 5}, schema: {minlength: 2}, c: 1}}
            c: {type: string, schema: {d: {type: string}}}
            d: [1]
        """
        edge_case_schema_files = [
            {"file_path": "schema/odd/my_section_schema.yml", "text": edge_case_schema},
            {
                "file_path": "schema/odd/vocabularies.yml",
                "text": "a: [x, X, x, 1, [y], null]\nb: z",
            },
        ]
        tables = {
            **self.inventory_tables(),
            "intent_files": self.intent_files(),
            "section_docs": self.section_docs(),
            "device_intent": [
                {"host": h, "network": self.network[h], **self.design(0.08)}
                for h in HOSTS[:-1]
            ],
            "field_rules": field_rules,
            "allowed_values": allowed_values * 2,
            "schema_files": schema_files + edge_case_schema_files,
            "address_policies": policies,
            "config_files": self.config_files(),
            "interface_readings": self.readings(),
        }
        tables["device_intent"][0] |= dict.fromkeys(SECTIONS)
        tables["device_intent"] += authentication_designs()
        return {
            name: self.random.sample(rows, len(rows)) for name, rows in tables.items()
        }
