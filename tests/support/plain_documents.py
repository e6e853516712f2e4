"""Plain Python reference implementations of the YAML and JSON document jobs."""

import ipaddress
import json
import re
from collections import Counter, defaultdict

import yaml
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType

from netsieve.operators.inventory import HOST_FIELDS, INHERITED_FIELDS
from netsieve.plans import audit_sql
from netsieve.schemas import SECTION_TYPES
from tests.support.tables import read_rows, run_sql

KINDS = {
    str: "string",
    int: "integer",
    float: "float",
    bool: "boolean",
    list: "list",
    dict: "dict",
}
LIMITS = {
    "min_value": "min",
    "max_value": "max",
    "min_length": "minlength",
    "max_length": "maxlength",
}


def kind_of(value) -> str:
    return KINDS.get(type(value), "null")


def is_long(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def _to_unique_key_dict(pairs) -> dict:
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def _decode_yaml_node(node):
    if isinstance(node, yaml.MappingNode):
        return _to_unique_key_dict(
            [(key.value, _decode_yaml_node(value)) for key, value in node.value]
        )
    if isinstance(node, yaml.SequenceNode):
        return [_decode_yaml_node(item) for item in node.value]
    text = node.value
    if node.style:
        return text
    if text in ("", "~", "null", "Null", "NULL"):
        return None
    if text in ("true", "True", "TRUE", "false", "False", "FALSE"):
        return text.lower() == "true"
    if re.fullmatch(r"[-+]?[0-9]+|0o[0-7]+|0x[0-9a-fA-F]+", text):
        return int(text, {"0o": 8, "0x": 16}.get(text[:2], 10))
    if re.fullmatch(r"[-+]?(\.[0-9]+|[0-9]+\.?[0-9]*)([eE][-+]?[0-9]+)?", text):
        return float(text)
    return text


def _compose_yaml_documents(text: str) -> list:
    """Parse text into YAML node trees, allowing tabs on blank lines as in YAML 1.2."""
    return list(yaml.compose_all(re.sub(r"(?m)^\t+$", "", text), yaml.CBaseLoader))


def load_yaml(text) -> dict | None:
    """Parse a single YAML mapping, or return None if the text is not a valid one."""
    try:
        (node,) = _compose_yaml_documents(text or "")
        return _decode_yaml_node(node) if isinstance(node, yaml.MappingNode) else None
    except (yaml.YAMLError, ValueError):
        return None


def load_json(text) -> dict | None:
    """Parse a JSON object, or return None if the text is not a valid one."""
    try:
        tree = json.loads(
            text or "", object_pairs_hook=_to_unique_key_dict, parse_constant=int
        )
    except ValueError:
        return None
    return tree if isinstance(tree, dict) else None


def _children(value, path: str, field: str):
    if isinstance(value, dict):
        return [
            (item, f"{path}.{key}", f"{field}.{key}") for key, item in value.items()
        ]
    if isinstance(value, list):
        return [
            (item, f"{path}[{pos}]", f"{field}[]") for pos, item in enumerate(value)
        ]
    return []


def walk_values(value, path: str = "", field: str = ""):
    for child in _children(value, path, field):
        yield child[0], child[1][1:], child[2][1:]
        yield from walk_values(*child)


def _address(value) -> ipaddress.IPv4Address | None:
    try:
        return ipaddress.IPv4Address(value) if type(value) in (str, int) else None
    except ValueError:
        return None


class Validator:
    def __init__(self, rules: list[dict], terms: set[tuple[str, str]]):
        self.rules = {
            (rule["section"], "." + rule["rule_path"]): rule for rule in rules
        }
        self.sections = {rule["section"] for rule in rules}
        self.terms = terms

    @classmethod
    def in_force(cls, folder: str) -> "Validator":
        terms = {
            (row["vocabulary"], row["term"])
            for row in read_rows(folder, "allowed_values")
        }
        return cls(read_rows(folder, "field_rules"), terms)

    def has_type(self, value, value_type: str) -> bool:
        address = _address(value)
        vocabulary_by_type = {
            "ospf_net_type": "ospf_nets",
            "crypto_algorithm": "crypto_algorithms",
        }
        if value_type in KINDS.values():
            return kind_of(value) == value_type
        if value_type in vocabulary_by_type:
            return (
                type(value) is str
                and (vocabulary_by_type[value_type], value.lower()) in self.terms
            )
        if value_type == "netmask":
            bits = f"{int(address):032b}" if address and type(value) is str else "?"
            return bool(re.fullmatch("1*0*|0*1*", bits))
        if value_type == "privipv4addr":
            return bool(address and address.is_private)
        return value_type != "ipv4addr" or bool(address)

    def findings(self, section: str, tree: dict | None) -> list[tuple[str, str, str]]:
        if tree is None:
            return [("", "parse_error", "unreadable document")]
        return sorted(
            (path[1:], *rest) for path, *rest in self._mapping(section, tree, "", "")
        )

    def _mapping(self, section: str, mapping: dict, path: str, field: str):
        for key, value in mapping.items():
            if (section, f"{field}.{key}") in self.rules and not re.search(
                r"[.\[]", key
            ):
                yield from self._value(
                    section, value, f"{path}.{key}", f"{field}.{key}"
                )
            else:
                yield f"{path}.{key}", "unknown", "unknown field"
        for (rule_section, rule_field), rule in self.rules.items():
            parent, _, key = rule_field.rpartition(".")
            is_child = (rule_section, parent) == (section, field) and not key.endswith(
                "[]"
            )
            if is_child and rule["required"] and key not in mapping:
                yield f"{path}.{key}", "required", "required field"

    def _value(self, section: str, value, path: str, field: str):
        rule = self.rules.get((section, field))
        if rule is None:
            return
        if value is None:
            yield path, "nullable", "null value not allowed"
            return
        if not self.has_type(value, rule["value_type"]):
            yield path, "type", f"must be of {rule['value_type']} type"
            return
        for column, rule_name in LIMITS.items():
            bound, measure = column.split("_")
            applies = type(value) in ((int,) if measure == "value" else (str, list))
            if applies and (limit := rule[column]) is not None:
                size = value if measure == "value" else len(value)
                if size < limit if bound == "min" else size > limit:
                    yield path, rule_name, f"{bound} {measure} is {limit}"
        if rule["value_type"] == "dict":
            yield from self._mapping(section, value, path, field)
        if rule["value_type"] == "list":
            for child in _children(value, path, field):
                yield from self._value(section, *child)


def _texts(folder: str, table: str) -> dict[str, str | None]:
    return {row["file_path"]: row["text"] for row in read_rows(folder, table)}


def run_checks(
    folder: str, validator: Validator | None = None
) -> dict[tuple[str, str], list]:
    active_validator = Validator.in_force(folder)
    texts = _texts(folder, "intent_files")
    results = {}
    for row in read_rows(folder, "inventory_hosts"):
        for section in active_validator.sections & set(row["conf_sections"] or ()):
            path = "yml/{0}/{0}_{1}.yml".format(row["host"], section)
            results[row["host"], section] = (
                (validator or active_validator).findings(
                    section, load_yaml(texts[path])
                )
                if path in texts
                else [("", "missing_document", "file not found")]
            )
    return results


def validate_fleet(folder: str):
    return [
        (*key, *finding)
        for key, findings in run_checks(folder).items()
        for finding in findings
    ]


def check_section(folder: str, section: str = "interfaces"):
    results = run_checks(folder)
    host_order = sorted(
        (row["host_pos"], row["host"]) for row in read_rows(folder, "inventory_hosts")
    )
    for pos, host in enumerate(
        (host for _, host in host_order if (host, section) in results), 1
    ):
        errors = sorted(
            f"{path}: {message}" if path else message
            for path, _, message in results[host, section]
        )
        yield host, pos, not errors, errors, "FAILED" if errors else "PASSED"


def fleet_gate(folder: str):
    results = run_checks(folder)
    hosts_by_scope = {("fleet", None): set()}
    for row in read_rows(folder, "inventory_hosts"):
        for scope in [("fleet", None), ("network", row["network"])]:
            hosts_by_scope.setdefault(scope, set()).add(row["host"])
    for scope, hosts in hosts_by_scope.items():
        keys = [key for key in results if key[0] in hosts]
        failed = {key[0] for key in keys if results[key]}
        yield *scope, len(dict(keys)), len(keys), len(failed), not failed, (
            123 if failed else 0
        )


def violation_hotspots(folder: str):
    n_checked = Counter(section for _, section in run_checks(folder))
    groups = defaultdict(list)
    for host, section, path, rule, _ in validate_fleet(folder):
        groups[section, re.sub(r"\[[0-9]+\]", "[]", path), rule].append(host)
    for key, hosts in groups.items():
        n_hosts = len(set(hosts))
        n_ranked_higher = sum(
            other_key[0] == key[0] and len(set(other_hosts)) > n_hosts
            for other_key, other_hosts in groups.items()
        )
        yield *key, len(hosts), n_hosts, n_hosts / n_checked[
            key[0]
        ], n_ranked_higher + 1


def _flatten_rules(path: str, rule):
    if not isinstance(rule, dict):
        return
    value_type = rule.get("type")
    nested_schema = rule.get("schema")
    yield {
        "rule_path": path,
        "value_type": value_type if type(value_type) is str else None,
        "required": rule.get("required") is True,
        **{
            column: rule[key] if is_long(rule.get(key)) else None
            for column, key in LIMITS.items()
        },
    }
    if value_type == "list":
        yield from _flatten_rules(f"{path}[]", nested_schema)
    if value_type == "dict" and isinstance(nested_schema, dict):
        for name, child in nested_schema.items():
            yield from _flatten_rules(f"{path}.{name}", child)


def rule_scan(folder: str):
    for path, text in _texts(folder, "schema_files").items():
        if match := re.fullmatch(r"schema/([^/]+)/([^/]+)_schema\.yml", path):
            for name, root_rule in (load_yaml(text) or {}).items():
                for rule in _flatten_rules(name, root_rule):
                    yield {"revision": match[1], "section": match[2], **rule}


def allowed_values_scan(folder: str):
    active_terms = Validator.in_force(folder).terms
    for path, text in _texts(folder, "schema_files").items():
        if match := re.fullmatch(r"schema/([^/]+)/vocabularies\.yml", path):
            for name, terms in (load_yaml(text) or {}).items():
                for term in (
                    {item for item in terms if type(item) is str}
                    if type(terms) is list
                    else ()
                ):
                    yield match[1], name, term, term == term.lower(), (
                        name,
                        term,
                    ) in active_terms


def schema_change_impact(folder: str):
    proposed_rules = [
        rule for rule in rule_scan(folder) if rule["revision"] == "strict"
    ]
    changed_sections = {rule["section"] for rule in proposed_rules}
    unchanged_rules = [
        rule
        for rule in read_rows(folder, "field_rules")
        if rule["section"] not in changed_sections
    ]
    terms = {row[1:3] for row in allowed_values_scan(folder) if row[0] == "strict"}
    proposed_results = run_checks(
        folder, Validator(proposed_rules + unchanged_rules, terms)
    )
    for key, before in run_checks(folder).items():
        after, baseline = proposed_results[key], {finding[:2] for finding in before}
        effect = [["passes", "breaks"], ["fixes", "fails"]][bool(before)][bool(after)]
        yield *key, len(before), len(after), sum(
            finding[:2] not in baseline for finding in after
        ), effect


def lint_intent_files(folder: str):
    def find_duplicate_key_lines(node):
        if isinstance(node, yaml.MappingNode):
            for pos, (key, value) in enumerate(node.value):
                if key.value in [
                    previous_key.value for previous_key, _ in node.value[:pos]
                ]:
                    yield key.start_mark.line + 1
                yield from find_duplicate_key_lines(value)
        elif isinstance(node, yaml.SequenceNode):
            for item in node.value:
                yield from find_duplicate_key_lines(item)

    for path, text in _texts(folder, "intent_files").items():
        if not text or not re.fullmatch(r"yml/[^/]+/[^/]+\.yml", path):
            continue
        lines = list(
            enumerate(text.replace("\r\n", "\n").removesuffix("\n").split("\n"), 1)
        )
        findings = {
            (n, "trailing-spaces") for n, line in lines if line.endswith((" ", "\t"))
        }
        findings |= {(n, "line-length") for n, line in lines if len(line) > 80}
        if not text.endswith("\n"):
            findings.add((len(lines), "new-line-at-end-of-file"))
        content = [
            (n, line) for n, line in lines if line.strip(" \t")[:1] not in ("", "#")
        ]
        findings |= {
            (n, "document-start")
            for n, line in content[:1]
            if not line.startswith("---")
        }
        try:
            nodes = _compose_yaml_documents(text)
            findings |= {
                (n, "key-duplicates")
                for node in nodes
                for n in find_duplicate_key_lines(node)
            }
        except yaml.YAMLError:
            findings.add((0, "syntax"))
        for line, rule in findings:
            yield path, line, rule, "warning" if rule == "document-start" else "error"


def to_canonical_json(tree) -> str:
    return json.dumps(tree, sort_keys=True)


def section_scan(folder: str):
    """Yield scan rows with each document as canonical JSON, omitting error messages."""
    for path, text in _texts(folder, "intent_files").items():
        if match := re.fullmatch(r"yml/([^/]+)/\1(?:_([^/]+))?\.yml", path):
            tree = load_yaml(text)
            type_counts = Counter(kind_of(value) for value, _, _ in walk_values(tree))
            n_values = type_counts.total() - type_counts["list"] - type_counts["dict"]
            doc_fields = (
                (to_canonical_json(tree), n_values, type_counts["string"])
                if tree is not None
                else [None] * 3
            )
            yield path, match[1], match[2], tree is not None, *doc_fields


def combined_document_drift(folder: str):
    texts = _texts(folder, "intent_files")
    for host in [
        match[1]
        for path in texts
        if (match := re.fullmatch(r"yml/([^/]+)/\1\.yml", path))
    ]:
        combined_doc = load_yaml(texts[f"yml/{host}/{host}.yml"])
        for section in SECTION_TYPES:
            section_doc = load_yaml(texts.get(f"yml/{host}/{host}_{section}.yml", "{}"))
            if combined_doc is None or section_doc is None:
                status = "unreadable"
            elif section in combined_doc and section in section_doc:
                is_equal = to_canonical_json(
                    combined_doc[section]
                ) == to_canonical_json(section_doc[section])
                status = "equal" if is_equal else "different"
            elif section in combined_doc or section in section_doc:
                status = "only_combined" if section in combined_doc else "only_section"
            else:
                status = "absent"
            yield host, section, status


def _entry_fields(entry) -> dict:
    def get_typed(mapping, key: str, expected_type: type):
        value = mapping.get(key) if isinstance(mapping, dict) else None
        is_string_list = type(value) is list and all(
            type(item) is str for item in value
        )
        matches_type = {int: is_long(value), list: is_string_list}.get(
            expected_type, type(value) is expected_type
        )
        return value if matches_type else None

    data = get_typed(entry, "data", dict)
    return {
        "hostname": get_typed(entry, "hostname", str),
        "port": get_typed(entry, "port", int),
        "platform": get_typed(entry, "platform", str),
        "group_names": get_typed(entry, "groups", list),
        "site": get_typed(data, "site", str),
        "device_role": get_typed(data, "role", str),
        "device_type": get_typed(data, "type", str),
        "domain": get_typed(data, "domain", str),
        "conf_sections": get_typed(data, "conf_sections", list),
    }


def inventory_scan(folder: str):
    kind_by_filename = {
        "hosts.yaml": "host",
        "groups.yaml": "group",
        "defaults.yaml": "defaults",
    }
    for path, text in _texts(folder, "inventory_files").items():
        if kind := kind_by_filename.get(path.split("/")[-1]):
            tree = load_yaml(text)
            if tree is None:
                kind, tree = "error", {None: None}
            entries = {"defaults": tree} if kind == "defaults" else tree
            for pos, (name, entry) in enumerate(entries.items()):
                yield {
                    "file_path": path,
                    "pos": pos,
                    "kind": kind,
                    "name": name,
                    **_entry_fields(entry),
                }


def inventory_upsert(folder: str):
    mtimes = {
        row["file_path"]: row["modified_at"]
        for row in read_rows(folder, "inventory_files")
    }
    entries = sorted(
        inventory_scan(folder),
        key=lambda entry: (mtimes[entry["file_path"]], entry["file_path"]),
    )
    incoming = {entry["name"]: entry for entry in entries if entry["kind"] == "host"}
    existing = {row["host"]: row for row in read_rows(folder, "inventory_hosts")}
    for host, row in (existing | incoming).items():
        action = (
            "kept"
            if host not in incoming
            else "updated" if host in existing else "inserted"
        )
        network = existing.get(host, {}).get("network")
        yield host, action, row.get("file_path"), network, *[
            row[name] for name in HOST_FIELDS
        ]


def inherit_host_fields(folder: str):
    mtimes = {
        row["file_path"]: row["modified_at"]
        for row in read_rows(folder, "inventory_files")
    }
    entries = sorted(
        inventory_scan(folder),
        key=lambda entry: (mtimes[entry["file_path"]], entry["file_path"]),
    )
    latest_entries = {(entry["kind"], entry["name"]): entry for entry in entries}

    def walk_hierarchy(entry: dict, visited: set):
        yield entry
        for name in entry["group_names"] or ():
            if ("group", name) in latest_entries and name not in visited:
                visited.add(name)
                yield from walk_hierarchy(latest_entries["group", name], visited)

    for (kind, host), host_entry in latest_entries.items():
        if kind == "host":
            layers = [
                *walk_hierarchy(host_entry, set()),
                latest_entries.get(("defaults", "defaults"), {}),
            ]
            resolved = {
                name: next(
                    (layer[name] for layer in layers if layer.get(name) is not None),
                    None,
                )
                for name in INHERITED_FIELDS
            }
            inherited = sorted(
                name for name, value in resolved.items() if value != host_entry[name]
            )
            yield host, host_entry["file_path"], *resolved.values(), inherited


def check_devices(folder: str):
    def count_by_host(sql: str) -> Counter:
        rows = run_sql(folder, sql).to_pylist()
        return Counter(
            row["host"]
            for row in rows
            if re.fullmatch(interface_pattern, row["interface"])
        )

    device_pattern = "(?i).*[-_](r|hub)[0-9]+"
    interface_pattern = "(?i)(loop|giga|tengig).*"
    lint_findings = [
        (path.split("/")[1], level) for path, _, _, level in lint_intent_files(folder)
    ]
    counters = [
        *(
            Counter(host for host, severity in lint_findings if severity == level)
            for level in ("error", "warning")
        ),
        Counter(finding[0] for finding in validate_fleet(folder)),
        count_by_host(
            "SELECT DISTINCT network, host, interface FROM interface_readings"
        ),
        count_by_host(audit_sql.L3_DESIGN_CHECK),
        count_by_host(audit_sql.AUDIT_POLICIES),
        count_by_host(audit_sql.PUBLIC_IPV4_INTERFACES),
    ]
    for host in (row["host"] for row in read_rows(folder, "inventory_hosts")):
        if re.fullmatch(device_pattern, host):
            host_counts = [counter[host] for counter in counters]
            yield host, *host_counts, (
                "FAILED" if host_counts[0] or host_counts[2] else "PASSED"
            )


def inventory_conflicts(folder: str):
    entries = defaultdict(list)
    for entry in inventory_scan(folder):
        entries[entry["kind"], entry["name"]].append(entry)
    for host, _, latest_file, *_ in inventory_upsert(folder):
        for field in HOST_FIELDS:
            values = [repr(entry[field]) for entry in entries["host", host]]
            if len(set(values)) > 1:
                yield host, field, len(values), len(set(values)), latest_file


def _load_submissions(folder: str) -> list[dict]:
    """Return deduplicated submissions, oldest first, with their parsed documents and findings."""
    validator = Validator.in_force(folder)
    rows = {
        row["submission_id"]: row for row in read_rows(folder, "section_docs")
    }.values()
    for row in rows:
        row["tree"] = load_json(row["doc"])
        has_rules = row["section"] in validator.sections
        row["findings"] = (
            validator.findings(row["section"], row["tree"]) if has_rules else None
        )
    return sorted(rows, key=lambda row: (row["submitted_at"], row["submission_id"]))


def _submission_findings(folder: str, *rules: str):
    for row in _load_submissions(folder):
        for finding in row["findings"] or ():
            if finding[1] in rules:
                yield row["submission_id"], row["host"], row["section"], *finding


def check_structure(folder: str):
    return _submission_findings(
        folder, "parse_error", "unknown", "required", "nullable"
    )


def check_types(folder: str):
    return _submission_findings(folder, "type")


def check_limits(folder: str):
    return _submission_findings(folder, *LIMITS.values())


def stream_validate_submissions(folder: str):
    for row in _load_submissions(folder):
        findings = row["findings"]
        status = "SKIPPED" if findings is None else "FAILED" if findings else "PASSED"
        rules = sorted({rule for _, rule, _ in findings or ()})
        yield *list(row.values())[:4], status, len(findings or ()), rules


def host_verdicts(folder: str):
    checked_rows = [
        row for row in _load_submissions(folder) if row["findings"] is not None
    ]
    latest_valid_ids = {
        (row["host"], row["section"]): row["submission_id"]
        for row in checked_rows
        if not row["findings"]
    }
    for key, row in {
        (row["host"], row["section"]): row for row in checked_rows
    }.items():
        findings = row["findings"]
        yield (
            *key,
            row["submission_id"],
            not findings,
            "FAILED" if findings else "PASSED",
            findings,
            latest_valid_ids.get(key),
        )


def cast_value(value, data_type: DataType):
    if value is None:
        return None
    if isinstance(data_type, ArrayType):
        return [cast_value(item, data_type.elementType) for item in value]
    if isinstance(data_type, StructType):
        return {
            field.name: cast_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, LongType):
        return value if is_long(value) else None
    return str(value) if isinstance(data_type, StringType) else value


def section_types() -> dict[str, DataType]:
    return {section: DataType.fromDDL(ddl) for section, ddl in SECTION_TYPES.items()}


def assemble_device_intent(folder: str):
    types, designs = section_types(), {}
    for row in _load_submissions(folder):
        if row["findings"] == [] and (section := row["section"]) in types:
            null_fields = dict.fromkeys([*(f"{name}_id" for name in types), *types])
            design = designs.setdefault(
                row["host"], {"host": row["host"], **null_fields}
            )
            design[f"{section}_id"] = row["submission_id"]
            design[section] = cast_value(row["tree"].get(section), types[section])
    return designs.values()


def promote_submissions(folder: str):
    existing = {row["host"]: row for row in read_rows(folder, "device_intent")}
    submitted = {row["host"]: row for row in assemble_device_intent(folder)}
    for host in existing | submitted:
        updates = submitted.get(host, {})
        replaced = sorted(
            name for name in SECTION_TYPES if updates.get(f"{name}_id") is not None
        )
        design = existing.get(host, {}) | {name: updates[name] for name in replaced}
        action = (
            "inserted" if host not in existing else "updated" if replaced else "kept"
        )
        ospf = design.get("ospf") or {}
        arrays = [design.get("interfaces"), ospf.get("nets"), design.get("keychains")]
        sizes = [len(items or ()) for items in arrays]
        yield host, design.get("network"), action, replaced, *sizes, ospf.get("rid")


def validated_designs(folder: str):
    """Yield the design from the intent files of each host with no validation findings."""
    results = run_checks(folder)
    texts = _texts(folder, "intent_files")
    types = section_types()
    blocked = {host for (host, _), findings in results.items() if findings}
    for host in {row["host"] for row in read_rows(folder, "inventory_hosts")} - blocked:
        design = {"host": host, "network": "any"}
        for section in [name for name in types if (host, name) in results]:
            tree = load_yaml(texts[f"yml/{host}/{host}_{section}.yml"])
            design[section] = cast_value(tree.get(section), types[section])
        yield design


def _drop_null_fields(value):
    if isinstance(value, dict):
        return {
            key: _drop_null_fields(item)
            for key, item in value.items()
            if item is not None
        }
    return list(map(_drop_null_fields, value)) if isinstance(value, list) else value


def validate_designs(folder: str):
    validator = Validator.in_force(folder)
    for design in map(_drop_null_fields, read_rows(folder, "device_intent")):
        for section in validator.sections & set(SECTION_TYPES) & set(design):
            for finding in validator.findings(section, {section: design[section]}):
                yield design["host"], section, *finding


def field_profile(folder: str):
    declared = {
        (rule["section"], rule["rule_path"])
        for rule in read_rows(folder, "field_rules")
    }
    groups = defaultdict(list)
    for row in _load_submissions(folder):
        for value, _, field in walk_values(row["tree"]):
            groups[row["section"], field, kind_of(value)].append(
                (row["submission_id"], value)
            )
    for key, occurrences in groups.items():
        sizes = [
            len(item) for _, item in occurrences if type(item) in (str, list, dict)
        ]
        sizes += [item for _, item in occurrences if is_long(item)]
        min_size = min(sizes, default=None)
        max_size = max(sizes, default=None)
        yield *key, len(occurrences), len(dict(occurrences)), min_size, max_size, key[
            :2
        ] in declared


def revision_diff(folder: str):
    previous = {}
    for row in _load_submissions(folder):
        if row["tree"] is None:
            continue
        key = row["host"], row["section"]
        new = {
            path: to_canonical_json(value)
            for value, path, _ in walk_values(row["tree"])
            if not _children(value, "", "")
        }
        previous_id, old = previous.get(key, (None, new))
        for path in {path for path, _ in old.items() ^ new.items()}:
            change = (
                "added"
                if path not in old
                else "removed" if path not in new else "changed"
            )
            yield row["submission_id"], previous_id, *key, path, change
        previous[key] = row["submission_id"], new


def compliance_scorecard(folder: str, offending_hosts: set[str]):
    invalid_hosts = {row[0] for row in validate_fleet(folder)}
    groups = {("fleet", None, None): set()}
    for row in read_rows(folder, "inventory_hosts"):
        network = row["network"]
        site = row["site"] and row["site"].strip(" ").lower()
        for key in [
            ("fleet", None, None),
            ("network", network, None),
            ("site", network, site),
        ]:
            groups.setdefault(key, set()).add(row["host"])
    for key, hosts in groups.items():
        n_compliant = len(hosts - invalid_hosts - offending_hosts)
        compliance_rate = n_compliant / len(hosts) if hosts else None
        yield *key, len(hosts), len(hosts & invalid_hosts), len(
            hosts & offending_hosts
        ), n_compliant, compliance_rate
