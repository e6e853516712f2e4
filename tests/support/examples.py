"""Row factories for hand-written test tables."""

from itertools import count

from tests.support.tables import at

_IDS = count(1)


def reading(host: str, interface: str, *prefixes: str | None, **changes) -> dict:
    """Build a reading for an active interface in network 'lab'. IDs increase with each call."""
    primary = prefixes[0] if prefixes else None
    key_fields = {"network": "lab", "host": host, "interface": interface}
    ordering_fields = {"reading_id": next(_IDS), "polled_at": at(), "received_at": at()}
    addresses = {
        "all_prefixes": prefixes,
        "primary_address": primary,
        "primary_network": primary,
    }
    return {
        **key_fields,
        **ordering_fields,
        **addresses,
        "active": True,
        "admin_up": True,
        **changes,
    }


def config(host: str, text: str | None, snapshot: str = "s", day: int = 0) -> dict:
    upload = {"network": "lab", "snapshot": snapshot, "uploaded_at": at(days=day)}
    return {**upload, "config_id": next(_IDS), "file_name": f"{host}.cfg", "text": text}


def design_interface(
    name: str, ipv4: str | None, mask: str | None = "255.255.255.0", **ospf
) -> dict:
    """Build an enabled interface for a design, with optional OSPF settings."""
    return {
        "name": name,
        "ipv4": ipv4,
        "mask": mask,
        "enabled": True,
        "ospf_config": ospf or None,
    }


def design(host: str, *ports: dict, rid: str | None = None, **changes) -> dict:
    """Build a design in network 'lab' with no passive OSPF interfaces."""
    ospf = {"rid": rid, "no_passives": [{"name": port["name"]} for port in ports]}
    return {
        "host": host,
        "network": "lab",
        "interfaces": ports,
        "ospf": ospf,
        **changes,
    }


def device(host: str, **fields) -> dict:
    return {"host": host, "host_pos": next(_IDS), "network": "lab", **fields}


def submission(
    submission_id: int, doc: str, host: str = "r1", section: str = "interfaces"
) -> dict:
    key_fields = {"submission_id": submission_id, "host": host, "section": section}
    return {**key_fields, "submitted_at": at(hours=submission_id), "doc": doc}


def file_rows(text_by_path: dict[str, str | None]) -> list[dict]:
    return [
        {"file_path": path, "modified_at": at(), "text": text}
        for path, text in text_by_path.items()
    ]
