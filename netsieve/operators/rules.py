"""Validation rules: the active rule set, and rule tables parsed from YAML schema files."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions import ipv4, json_text, yaml_text
from netsieve.operators import trees
from netsieve.small_tables import collect_small_table

# Maps each enumerated value type to the vocabulary that lists its allowed values.
VOCABULARY_TYPES = {
    "ospf_net_type": "ospf_nets",
    "crypto_algorithm": "crypto_algorithms",
}

# Maps each limit column of the rule table to its key in the schema file.
LIMIT_KEYS = {
    "min_value": "min",
    "max_value": "max",
    "min_length": "minlength",
    "max_length": "maxlength",
}


class Value(NamedTuple):
    """A non-null value to validate: its JSON type, such as 'string' or 'integer', and its text."""

    kind: Column
    text: Column


TypeCheck = Callable[[Value], Column]


def _kind_check(kind: str) -> TypeCheck:
    return lambda value: value.kind == kind


def _vocabulary_check(terms: frozenset[str]) -> TypeCheck:
    return lambda value: (value.kind == "string") & F.lower(value.text).isin(
        sorted(terms)
    )


def _is_address(value: Value) -> Column:
    in_range = value.text.try_cast("long").between(0, ipv4.LAST_ADDRESS)
    return F.when(value.kind == "integer", in_range).otherwise(
        ipv4.is_address(value.text)
    )


def _is_private_address(value: Value) -> Column:
    return _is_address(value) & ipv4.is_private(ipv4.id_to_number(value.text))


def _is_mask(value: Value) -> Column:
    return ipv4.is_netmask(value.text) | ipv4.is_host_mask(value.text)


BUILT_IN_TYPES: Mapping[str, TypeCheck] = {
    **{
        kind: _kind_check(kind)
        for kind in ("string", "integer", "boolean", "list", "dict")
    },
    "ipv4addr": _is_address,
    "netmask": _is_mask,
    "privipv4addr": _is_private_address,
}


class Rule(NamedTuple):
    """The validation rule for one field, such as ``ospf.nets[].ip``. Limits are inclusive."""

    section: str
    rule_path: str
    value_type: str | None
    required: bool = False
    min_value: int | None = None
    max_value: int | None = None
    min_length: int | None = None
    max_length: int | None = None


@dataclass(frozen=True)
class RuleBook:
    """A set of validation rules with its vocabularies and any custom value types."""

    rules: tuple[Rule, ...]
    vocabularies: Mapping[str, frozenset[str]] = field(default_factory=dict)
    value_types: Mapping[str, TypeCheck] = field(default_factory=dict)

    @classmethod
    def from_tables(
        cls,
        field_rules: DataFrame,
        allowed_values: DataFrame | None = None,
        value_types: Mapping[str, TypeCheck] | None = None,
    ) -> "RuleBook":
        """Collect the rule and vocabulary tables to the driver. Neither grows with fleet size."""
        rule_rows = collect_small_table(field_rules.select(*Rule._fields), "rules")
        terms_by_vocabulary = defaultdict(set)
        if allowed_values is not None:
            for row in collect_small_table(
                allowed_values.select("vocabulary", "term"), "terms"
            ):
                terms_by_vocabulary[row.vocabulary].add(row.term)
        return cls(
            tuple(Rule(*row) for row in rule_rows),
            {name: frozenset(terms) for name, terms in terms_by_vocabulary.items()},
            value_types or {},
        )

    @property
    def sections(self) -> list[str]:
        """The sorted names of the sections that have rules."""
        return sorted({rule.section for rule in self.rules})

    def only(self, section: str) -> "RuleBook":
        """Return a copy with only one section's rules. Raises ValueError if there are none."""
        if section not in self.sections:
            raise ValueError(
                f"section {section!r} has no rules; there are {self.sections}"
            )
        return replace(
            self, rules=tuple(rule for rule in self.rules if rule.section == section)
        )

    def revised(self, revision: "RuleBook") -> "RuleBook":
        """Return a copy with the revision's vocabularies, and its rules for sections in both."""
        revised_sections = set(self.sections) & set(revision.sections)
        unchanged_rules = [
            rule for rule in self.rules if rule.section not in revised_sections
        ]
        new_rules = [
            rule for rule in revision.rules if rule.section in revised_sections
        ]
        return replace(
            self,
            rules=(*unchanged_rules, *new_rules),
            vocabularies=revision.vocabularies,
        )

    def type_checks(self) -> dict[str, TypeCheck]:
        """Return the check for each value type in use. A type without one accepts any value."""
        vocabulary_checks = {
            name: _vocabulary_check(self.vocabularies.get(vocabulary, frozenset()))
            for name, vocabulary in VOCABULARY_TYPES.items()
        }
        used_types = {rule.value_type for rule in self.rules}
        checks = {**BUILT_IN_TYPES, **vocabulary_checks, **self.value_types}
        return {name: check for name, check in checks.items() if name in used_types}


def decode_schema_files(files: DataFrame) -> DataFrame:
    """Decode ``schema/REVISION/SECTION_schema.yml`` and ``schema/REVISION/vocabularies.yml``.

    Returns file_path, revision, section (null for vocabularies), doc and parse_error.
    """
    pattern = r"\Aschema/([^/]+)/(?:([^/]+)_schema|vocabularies)\.yml\z"
    decoded = yaml_text.decode(F.col("text"))
    return files.filter(F.col("file_path").rlike(pattern)).select(
        "file_path",
        F.regexp_extract("file_path", pattern, 1).alias("revision"),
        F.nullif(F.regexp_extract("file_path", pattern, 2), F.lit("")).alias("section"),
        decoded["doc"].alias("doc"),
        decoded["parse_error"].alias("parse_error"),
    )


def flatten_rules(schemas: DataFrame) -> DataFrame:
    """Flatten decoded schema files into the rule table's schema, one row per rule at any depth."""
    path, rule = F.col("rule_path"), F.col("_rule")
    value_type = json_text.as_string(json_text.get_path(rule, "type"))
    nested_schema = json_text.get_path(rule, "schema")

    def make_node(rule_path: Column, body: Column, is_closed: bool = True) -> Column:
        return F.struct(
            rule_path.alias("rule_path"),
            body.alias("_rule"),
            F.lit(is_closed).alias("_new"),
        )

    def make_field_nodes(mapping: Column, prefix: Column) -> Column:
        entries = F.map_entries(mapping)
        return F.transform(
            entries,
            lambda entry: make_node(F.concat(prefix, entry["key"]), entry["value"]),
        )

    field_nodes = make_field_nodes(
        json_text.as_mapping(nested_schema), F.concat(path, F.lit("."))
    )
    element_nodes = F.array(make_node(F.concat(path, F.lit("[]")), nested_schema))
    children = F.when(value_type == "dict", field_nodes).when(
        value_type == "list", element_nodes
    )
    with_children = F.array_append(
        F.coalesce(F.when(F.col("_new"), children), F.array()),
        make_node(path, rule, is_closed=False),
    )
    docs = schemas.filter(F.col("section").isNotNull())
    root_nodes = make_field_nodes(json_text.parse_document(F.col("doc")), F.lit(""))
    rules = trees.expand_levels(
        docs.select("revision", "section", F.inline(root_nodes)),
        lambda df: df.select("revision", "section", F.inline(with_children)),
        trees.max_depth(docs) - 2,
        F.col("_new"),
    )
    return rules.filter(json_text.as_mapping(rule).isNotNull()).select(
        "revision",
        "section",
        "rule_path",
        value_type.alias("value_type"),
        F.to_json(json_text.get_path(rule, "required"))
        .eqNullSafe("true")
        .alias("required"),
        *[
            json_text.as_integer(json_text.get_path(rule, key)).alias(column)
            for column, key in LIMIT_KEYS.items()
        ],
    )


def flatten_vocabularies(schemas: DataFrame) -> DataFrame:
    """Flatten decoded schema files to one row per revision, vocabulary and distinct string term."""
    vocabularies = json_text.parse_document(F.col("doc"))
    terms = F.transform(json_text.as_list(F.col("terms")), json_text.as_string)
    return (
        schemas.filter(F.col("section").isNull())
        .select("revision", F.explode(vocabularies).alias("vocabulary", "terms"))
        .select(
            "revision", "vocabulary", F.explode(F.array_distinct(terms)).alias("term")
        )
        .filter(F.col("term").isNotNull())
    )


def revision_rule_book(schemas: DataFrame) -> RuleBook:
    """Build a ``RuleBook`` from the decoded schema files of one revision."""
    return RuleBook.from_tables(flatten_rules(schemas), flatten_vocabularies(schemas))
