"""Validate the intent files of inventory hosts and report the results."""

from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.functions import interfaces
from netsieve.operators import (
    audit,
    intent_files,
    inventory,
    lint,
    rules,
    totals,
    validation,
)
from netsieve.operators.audit import INTERFACE_KEY, VIOLATION_COLUMNS
from netsieve.operators.ordered import sort_with_row_numbers
from netsieve.operators.rules import RuleBook, TypeCheck
from netsieve.operators.selection import Selector, filter_by_selector
from netsieve.operators.skew import join_lookup
from netsieve.session import materialize
from netsieve.sources.fleet import Fleet, Source
from netsieve.sources.results import Results


def _check_declared_sections(fleet: Fleet, rule_book: RuleBook) -> DataFrame:
    return intent_files.validate_declared_sections(
        fleet.hosts, fleet.intent_documents(rule_book), rule_book
    )


def check_section(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    section: str = "interfaces",
) -> DataFrame:
    """Report PASSED or FAILED for one section of every host that declares it, in inventory order.

    Replaces the ``section_reports/SECTION`` table. Raises ValueError if the section has no rules.
    """
    fleet = Fleet(spark, source)
    rule_book = fleet.rule_book().only(section)
    hosts_df = inventory.filter_by_section(fleet.hosts, section)
    checks_df = intent_files.validate_declared_sections(
        hosts_df, fleet.intent_documents(rule_book), rule_book, "host_pos"
    )
    errors = F.transform(
        "findings",
        lambda finding: F.concat_ws(
            ": ", F.when(finding.path != "", finding.path), finding.message
        ),
    )
    report_df = sort_with_row_numbers(
        checks_df, ["host_pos", "host"], "report_pos"
    ).select(
        "host",
        "report_pos",
        (F.size("findings") == 0).alias("is_valid"),
        F.sort_array(errors).alias("validation_errors"),
        validation.validation_status(F.col("findings")).alias("status"),
    )
    Results(spark, out_dir).table(f"section_reports/{quote(section, safe='')}").replace(
        report_df
    )
    return report_df


def validate_fleet(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    value_types: Mapping[str, TypeCheck] | None = None,
) -> DataFrame:
    """List all violations in each host's declared sections.

    Replaces the ``violations`` and ``unreadable_intent_files`` tables. ``value_types`` registers
    custom types that rules can reference, each as a function from a ``Value`` to a boolean column.
    """
    fleet = Fleet(spark, source)
    results = Results(spark, out_dir)
    failed_df = materialize(
        _check_declared_sections(fleet, fleet.rule_book(value_types)).filter(
            F.size("findings") > 0
        )
    )
    results.table("unreadable_intent_files").replace(
        intent_files.unreadable_files(failed_df)
    )
    return results.table("violations").replace(intent_files.explode_findings(failed_df))


def fleet_gate(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the intent release gate for each network and for the whole fleet.

    Replaces the ``gate`` table whether the gate passes or fails.
    """
    fleet = Fleet(spark, source)
    gate_df = intent_files.release_gate(
        fleet.hosts, _check_declared_sections(fleet, fleet.rule_book())
    )
    return Results(spark, out_dir).table("gate").replace(gate_df)


def violation_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Rank fields and rules by the number of failing hosts, to help prioritize fixes."""
    fleet = Fleet(spark, source)
    return intent_files.rank_finding_hotspots(
        materialize(_check_declared_sections(fleet, fleet.rule_book()))
    )


def schema_change_impact(
    spark: SparkSession, source: Source, *, revision: str = "strict"
) -> DataFrame:
    """Dry-run a proposed rule revision and report which checks it would break or fix.

    Raises ValueError if the revision has no schema or vocabulary file.
    """
    fleet = Fleet(spark, source)
    schemas_df = rules.decode_schema_files(fleet.table("schema_files"))
    revision_df = materialize(schemas_df.filter(F.col("revision") == revision))
    if revision_df.isEmpty():
        raise ValueError(f"there is no revision {revision!r}")
    current_rules = fleet.rule_book()
    proposed_rules = current_rules.revised(rules.revision_rule_book(revision_df))
    docs_df = materialize(fleet.intent_documents(current_rules))
    return intent_files.rule_change_impact(
        intent_files.validate_declared_sections(fleet.hosts, docs_df, current_rules),
        intent_files.validate_declared_sections(fleet.hosts, docs_df, proposed_rules),
    )


def compliance_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Count hosts with invalid intent or loopback violations per site, network and fleet."""
    fleet = Fleet(spark, source)
    invalid_df = _check_declared_sections(fleet, fleet.rule_book()).filter(
        F.size("findings") > 0
    )
    state_df = fleet.interface_state(*audit.POLICY_PROPERTIES)
    violations_df = audit.find_violations(
        state_df, audit.LOOPBACK_PREFIX, audit.LOOPBACK_SUPERNET
    )
    return audit.build_scorecard(fleet.hosts, invalid_df, violations_df)


def check_devices(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    devices: Selector = ".*[-_](r|hub)[0-9]+",
    names: Selector = "(loop|giga|tengig).*",
) -> DataFrame:
    """Lint, validate and audit the selected devices, returning one status per device.

    ``devices`` selects hosts and ``names`` their interfaces, as in ``select_interfaces``. Only lint
    errors and validation findings fail a host. Replaces these tables under ``device_checks/``:
    ``verdicts``, ``lint_findings``, ``violations``, ``design_offenders`` and ``policy_offenders``.
    """
    fleet = Fleet(spark, source)
    results = Results(spark, out_dir)
    hosts_df = filter_by_selector(fleet.hosts, "host", devices)
    rule_book = fleet.rule_book()

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return results.table(f"device_checks/{name}").replace(df)

    files_df = lint.in_host_folders(fleet.intent_files, "*.yml").withColumn(
        "host", lint.host_folder()
    )
    docs_df = filter_by_selector(fleet.intent_documents(rule_book), "host", devices)
    if "well_formed" in docs_df.columns:
        docs_df = materialize(docs_df)
        lint_findings_df = lint.lint(
            filter_by_selector(files_df, "host", devices),
            is_decoded=intent_files.file_has_rules(rule_book),
        )
        lint_findings_df = lint_findings_df.unionByName(
            lint.find_syntax_issues(lint.in_host_folders(docs_df, "*.yml"))
        )
    else:
        # Documents decoded by an upstream job may be stale, so lint the current files in full.
        lint_findings_df = lint.lint(filter_by_selector(files_df, "host", devices))
    lint_findings_df = lint_findings_df.withColumn("host", lint.host_folder()).join(
        hosts_df, "host", "left_semi"
    )
    lint_findings_df = write_table("lint_findings", lint_findings_df)
    checks_df = intent_files.validate_declared_sections(hosts_df, docs_df, rule_book)
    columns = "primary_address", *audit.POLICY_PROPERTIES
    selected_state_df = fleet.interface_state(*columns, devices=devices, names=names)
    state_df = materialize(
        join_lookup(selected_state_df, hosts_df.select("host"), ["host"])
    )
    design_violations_df = audit.find_violations(
        state_df, audit.LOOPBACK_PREFIX, audit.LOOPBACK_SUPERNET
    )
    policy_violations_df = audit.find_policy_violations(state_df, fleet.policies)
    counts_df = totals.counts_per_key(
        hosts_df.select("host"),
        n_lint_errors=lint_findings_df.filter(F.col("level") == "error"),
        n_lint_warnings=lint_findings_df.filter(F.col("level") == "warning"),
        n_findings=write_table("violations", intent_files.explode_findings(checks_df)),
        n_interfaces=state_df,
        n_design_offences=write_table(
            "design_offenders",
            design_violations_df.select(*INTERFACE_KEY, *VIOLATION_COLUMNS),
        ),
        n_policy_offences=write_table(
            "policy_offenders",
            policy_violations_df.select(
                "policy_id", *INTERFACE_KEY, *VIOLATION_COLUMNS
            ),
        ),
        n_public=state_df.filter(interfaces.has_public_address()),
    )
    has_failed = F.col("n_lint_errors") + F.col("n_findings") > 0
    status = F.when(has_failed, "FAILED").otherwise("PASSED")
    return write_table("verdicts", counts_df.withColumn("status", status))
