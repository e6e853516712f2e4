"""Independent reference implementations of exact-result jobs: SQL if available, else Python."""

from netsieve.plans import (
    addressing,
    addressing_sql,
    audit,
    audit_sql,
    designs,
    designs_sql,
    ingestion,
    ingestion_sql,
    inventory,
    inventory_sql,
    rendering,
    rendering_sql,
    snapshots,
    snapshots_sql,
    submissions,
    topology,
    topology_sql,
    validation,
)
from netsieve.streaming import changes, changes_sql, readings, readings_sql
from tests.support import plain_credentials, plain_documents, plain_graphs
from tests.support.tables import run_sql

SQL_MODULES = {
    addressing: addressing_sql,
    audit: audit_sql,
    designs: designs_sql,
    ingestion: ingestion_sql,
    inventory: inventory_sql,
    rendering: rendering_sql,
    snapshots: snapshots_sql,
    topology: topology_sql,
    changes: changes_sql,
    readings: readings_sql,
}
SQL = {
    job: getattr(sql_module, name.upper())
    for module, sql_module in SQL_MODULES.items()
    for name, job in vars(module).items()
    if getattr(job, "__module__", None) == module.__name__
    and hasattr(sql_module, name.upper())
}
REFERENCE_PYTHON = {
    validation.check_section: plain_documents.check_section,
    validation.validate_fleet: plain_documents.validate_fleet,
    validation.fleet_gate: plain_documents.fleet_gate,
    validation.violation_hotspots: plain_documents.violation_hotspots,
    validation.schema_change_impact: plain_documents.schema_change_impact,
    validation.check_devices: plain_documents.check_devices,
    ingestion.lint_intent_files: plain_documents.lint_intent_files,
    ingestion.combined_document_drift: plain_documents.combined_document_drift,
    ingestion.rule_scan: plain_documents.rule_scan,
    ingestion.allowed_values_scan: plain_documents.allowed_values_scan,
    inventory.inventory_scan: plain_documents.inventory_scan,
    inventory.inventory_upsert: plain_documents.inventory_upsert,
    inventory.inherit_host_fields: plain_documents.inherit_host_fields,
    inventory.inventory_conflicts: plain_documents.inventory_conflicts,
    inventory.inventory_change_impact: plain_credentials.inventory_change_impact,
    ingestion.credential_scan: plain_credentials.credential_scan,
    submissions.check_structure: plain_documents.check_structure,
    submissions.check_types: plain_documents.check_types,
    submissions.check_limits: plain_documents.check_limits,
    submissions.host_verdicts: plain_documents.host_verdicts,
    submissions.assemble_device_intent: plain_documents.assemble_device_intent,
    submissions.promote_submissions: plain_documents.promote_submissions,
    submissions.field_profile: plain_documents.field_profile,
    submissions.revision_diff: plain_documents.revision_diff,
    changes.stream_validate_submissions: plain_documents.stream_validate_submissions,
    designs.validate_designs: plain_documents.validate_designs,
    designs.area_route_summaries: plain_graphs.area_route_summaries,
    designs.ospf_area_partitions: plain_graphs.ospf_area_partitions,
    designs.ospf_designated_routers: plain_graphs.ospf_designated_routers,
    designs.designed_links_down: plain_graphs.designed_links_down,
    designs.ospf_path_costs: plain_graphs.ospf_path_costs,
    topology.single_points_of_failure: plain_graphs.single_points_of_failure,
    topology.critical_links: plain_graphs.critical_links,
}


def name_of(job) -> str:
    return job.__name__


def expected_rows(job, data_dir: str):
    return (
        run_sql(data_dir, SQL[job])
        if job in SQL
        else list(REFERENCE_PYTHON[job](data_dir))
    )
