"""Load, redact and serialize the variables of inventory entries.

A variable is a key under an entry's ``data``. Strings are stored as is and other values as JSON
with sorted keys, so inheritance replaces lists and mappings rather than merging them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from netsieve.functions import json_text, secrets

# Variables stored in dedicated columns of the host table.
COLUMNS = {
    "site": "site",
    "role": "device_role",
    "type": "device_type",
    "conf_sections": "conf_sections",
}

_CREDENTIAL_NAME_REASON = "named like a credential"


def _redaction_reason(member: Column) -> Column:
    nested_keys = json_text.extract_all_keys(member["json"])
    return (
        F.when(secrets.may_name_credential(member["name"]), _CREDENTIAL_NAME_REASON)
        .when(F.exists(nested_keys, secrets.may_name_credential), "holds a credential")
        .when(secrets.has_url_login(member["json"]), "holds a URL with a login")
    )


def to_redacted_map(members: Column) -> Column:
    """Convert the members of ``data`` to a map of strings.

    A redacted variable is set to ``SECRET``, so its key stays visible and overrides inherited values.
    """

    def to_map_entry(member: Column) -> Column:
        raw_value = json_text.unquote(member["json"])
        safe_value = F.when(_redaction_reason(member).isNull(), raw_value).otherwise(
            secrets.SECRET
        )
        return F.struct(member["name"], F.when(member["json"] != "null", safe_value))

    return F.map_from_entries(F.transform(members, to_map_entry))


def list_redactions(members: Column, ignored_keys: Column) -> Column:
    """Return the ``key`` and ``reason`` for each redacted variable and each ignored key."""

    def make_redaction(key: Column, reason: Column) -> Column:
        return F.struct(key.alias("key"), reason.alias("reason"))

    def classify_member(member: Column) -> Column:
        reason = F.when(member["json"] != "null", _redaction_reason(member))
        return make_redaction(F.concat(F.lit("data."), member["name"]), reason)

    def classify_key(key: Column) -> Column:
        reason = F.when(secrets.may_name_credential(key), _CREDENTIAL_NAME_REASON)
        return make_redaction(key, reason.otherwise("no field of an entry"))

    candidates = F.array(
        F.transform(ignored_keys, classify_key), F.transform(members, classify_member)
    )
    return F.filter(
        F.flatten(F.array_compact(candidates)), lambda x: x["reason"].isNotNull()
    )
