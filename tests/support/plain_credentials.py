"""Pure-Python reference implementations of the credential scan and inventory change impact."""

import json
import re
from collections import defaultdict

from tests.support.plain_documents import inventory_scan, load_yaml
from tests.support.tables import read_rows

COLUMNS = {"site": "site", "role": "device_role", "type": "device_type"}


def is_sensitive(name: str) -> bool:
    parts = [part.lower() for part in re.findall("[A-Z]+[a-z]*|[a-z]+", name)]
    pairs = set(zip(parts, parts[1:], strict=False))
    return "password" in parts or "secret" in parts or ("key", "string") in pairs


def _find_url_secrets(text: str, location: str):
    if match := re.search("://[^ /]+?:([^ /]+?)@", text):
        yield location, "url", match[1]


def find_tree_secrets(value, path: str = "", in_secret: bool = False):
    if isinstance(value, dict):
        for key, item in value.items():
            yield from find_tree_secrets(
                item, f"{path}.{key}", in_secret or is_sensitive(key)
            )
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_tree_secrets(item, f"{path}[{index}]", in_secret)
    elif in_secret and type(value) in (int, str) and value != "":
        yield path[1:], "field", str(value)
    elif isinstance(value, str):
        yield from _find_url_secrets(value, path[1:])


def _find_config_secrets(text: str):
    for line_number, line in enumerate(text.replace("\r\n", "\n").split("\n"), 1):
        words = [word for word in line.split(" ") if word]
        args = next(
            (words[n + 1 :] for n, word in enumerate(words) if is_sensitive(word)), []
        )
        if args and words[0] != "description":
            yield str(line_number), "line", args[
                len(args) > 1 and args[0] in list("0123456789")
            ]
        else:
            yield from _find_url_secrets(line, str(line_number))


def credential_scan(folder: str):
    findings = []
    for source in ("inventory_files", "intent_files"):
        for row in read_rows(folder, source):
            if (tree := load_yaml(row["text"])) is None and row["text"]:
                yield source, row["file_path"], None, "unscanned", None
            findings += [
                (source, row["file_path"], *secret)
                for secret in find_tree_secrets(tree)
            ]
    for row in read_rows(folder, "config_files"):
        file = "config_files", str(row["config_id"])
        findings += [
            (*file, *secret) for secret in _find_config_secrets(row["text"] or "")
        ]
    files_by_secret = defaultdict(set)
    for source, file, *_, secret in findings:
        files_by_secret[secret].add((source, file))
    yield from (
        (*location, len(files_by_secret[secret])) for *location, secret in findings
    )


def _resolve_effective_values(host: tuple, groups: dict) -> dict:
    def walk_groups(group_names, visited: set):
        for name in group_names or ():
            if name in groups and name not in visited:
                visited.add(name)
                yield name, groups[name][1]
                yield from walk_groups(groups[name][0], visited)

    defaults = groups.get("defaults", (None, {}))[1]
    layers = [(None, host[1]), *walk_groups(host[0], set()), ("defaults", defaults)]
    return {
        name: (value, source)
        for source, values in reversed(layers)
        for name, value in values.items()
        if value is not None
    }


def _load_candidate_values(folder: str) -> dict[str, dict]:
    files = {row["file_path"]: row for row in read_rows(folder, "inventory_files")}
    trees = {path: load_yaml(row["text"]) for path, row in files.items()}
    scan_rows = [row for row in inventory_scan(folder) if row["kind"] != "error"]
    scan_rows.sort(
        key=lambda row: (files[row["file_path"]]["modified_at"], row["file_path"])
    )
    candidates = defaultdict(dict)
    for row in scan_rows:
        tree = trees[row["file_path"]]
        entry = tree if row["kind"] == "defaults" else tree[row["name"]]
        data = entry.get("data") if isinstance(entry, dict) else None
        candidates[row["kind"]][row["name"]] = row["group_names"], (
            data if type(data) is dict else {}
        )
    return candidates


def _as_json(value) -> str | None:
    text = json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)
    return None if value is None else text


def inventory_change_impact(folder: str):
    candidates = _load_candidate_values(folder)
    groups = {
        row["group_name"]: (row["parents"], dict(row["vars"] or ()))
        for row in read_rows(folder, "inventory_groups")
    }
    new_groups = groups | candidates["group"] | candidates["defaults"]
    for row in read_rows(folder, "inventory_hosts"):
        columns = {**COLUMNS, "conf_sections": "conf_sections"}.items()
        host_vars = dict(row["vars"] or ()) | {
            k: row[c] for k, c in columns if row[c] is not None
        }
        host = row["group_names"], host_vars
        before = _resolve_effective_values(host, groups)
        after = _resolve_effective_values(
            candidates["host"].get(row["host"], host), new_groups
        )
        for name in before | after:
            (old, _), (new, source) = (
                values.get(name, (None, None)) for values in (before, after)
            )
            if (json_values := [_as_json(old), _as_json(new)])[0] != json_values[1]:
                change = (
                    "added" if old is None else "removed" if new is None else "changed"
                )
                is_redacted = any(find_tree_secrets({name: [old, new]}))
                output_values = [None, None] if is_redacted else json_values
                yield row["host"], name, change, *output_values, source, is_redacted
