"""Load each job input from its table or from a raw directory that overrides it."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import cached_property
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netsieve.operators import audit, configs, intent_files, inventory, rules
from netsieve.operators.rules import RuleBook, TypeCheck
from netsieve.operators.selection import Selector
from netsieve.schemas import SCHEMAS
from netsieve.session import materialize
from netsieve.sources import tables
from netsieve.sources.filesystem import FileSystem
from netsieve.sources.folders import HostFolder, WorkingCopy, read_text_files
from netsieve.sources.results import Results


@dataclass(frozen=True)
class SnapshotFolder:
    """A directory of device configs (top-level or under ``configs/``) uploaded as one snapshot."""

    path: str
    network: str
    snapshot: str
    uploaded_at: datetime = field(default_factory=lambda: datetime.now(UTC))


@dataclass(frozen=True)
class Locations:
    """Input paths for a job. Each raw directory, if set, overrides the corresponding tables.

    ``tables`` contains ``NAME.parquet``. ``intent`` is a ``WorkingCopy``, a path to one, or a
    ``HostFolder``. ``inventory`` contains ``hosts.yaml``, ``groups.yaml`` and ``defaults.yaml`` at
    any depth. ``rules`` contains ``SECTION_schema.yml`` at any depth; its other YAML files are
    vocabularies.

    ``earlier`` chains jobs. It is the output directory of upstream jobs, whose merged inventory,
    promoted designs, exported or decoded intent and models override the original inputs.

    If ``from_configs`` or ``snapshot`` is set, the current interface state is derived from the
    current configs instead of the readings.
    """

    tables: str | None = None
    intent: str | WorkingCopy | HostFolder | None = None
    inventory: str | None = None
    rules: str | None = None
    snapshot: SnapshotFolder | None = None
    earlier: str | None = None
    from_configs: bool = False


Source = str | PathLike | Locations


class Fleet:
    """Exposes job inputs as lazily loaded DataFrames."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.locations = (
            source if isinstance(source, Locations) else Locations(str(source))
        )

    def table(self, name: str) -> DataFrame:
        if (upstream_df := self._earlier_result(name)) is not None:
            return upstream_df.select(StructType.fromDDL(SCHEMAS[name]).names)
        return tables.read_table(self.spark, self._table_folder(name), name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return tables.stream_table(
            self.spark, self._table_folder(name), name, files_per_batch
        )

    @cached_property
    def hosts(self) -> DataFrame:
        if self.locations.inventory:
            return inventory.build_host_table(self.inventory_entries)
        return self.table("inventory_hosts")

    @cached_property
    def groups(self) -> DataFrame:
        if self.locations.inventory:
            return inventory.build_group_table(self.inventory_entries)
        return self.table("inventory_groups")

    @cached_property
    def inventory_files(self) -> DataFrame:
        if self.locations.inventory:
            return read_text_files(self.spark, self.locations.inventory, "inv/")
        return tables.repartition_small_scan(self.table("inventory_files"), "file_path")

    @cached_property
    def inventory_entries(self) -> DataFrame:
        """Entries from the raw inventory files, checkpointed so they are decoded only once."""
        return materialize(inventory.scan_entries(self.inventory_files))

    @cached_property
    def intent_files(self) -> DataFrame:
        if not (location := self.locations.intent):
            return tables.repartition_small_scan(
                self.table("intent_files"), "file_path"
            )
        has_explicit_layout = isinstance(location, WorkingCopy | HostFolder)
        return (location if has_explicit_layout else WorkingCopy(str(location))).read(
            self.spark
        )

    def raw_files(self) -> dict[str, DataFrame]:
        """Return inventory, intent and config files by table name, skipping unconfigured inputs."""
        raw_locations = {
            "inventory_files": self.locations.inventory,
            "intent_files": self.locations.intent,
            "config_files": self.locations.snapshot,
        }
        configured_tables = [
            name
            for name, location in raw_locations.items()
            if location or self.locations.tables
        ]
        if not configured_tables:
            raise ValueError("this job reads raw files, but no folder was given")
        return {name: getattr(self, name) for name in configured_tables}

    def intent_documents(self, rule_book: RuleBook) -> DataFrame:
        """Return section files that have rules as JSON, reusing upstream output if available."""
        if (decoded_df := self._earlier_result("intent_documents")) is None:
            return intent_files.decode_files_with_rules(self.intent_files, rule_book)
        docs_with_rules_df = decoded_df.filter(
            F.col("section").isin(rule_book.sections)
        )
        return docs_with_rules_df.select(
            "file_path", "host", "section", "doc", "parse_error"
        )

    @cached_property
    def submissions(self) -> DataFrame:
        return tables.repartition_small_scan(self.table("section_docs"))

    @cached_property
    def designs(self) -> DataFrame:
        return tables.repartition_small_scan(self.table("device_intent"), "host")

    @cached_property
    def readings(self) -> DataFrame:
        return self.table("interface_readings")

    def interface_state(
        self, *columns: str, devices: Selector = None, names: Selector = None
    ) -> DataFrame:
        """Return ``columns`` for each selected interface from its latest reading or current config.

        When the state comes from configs, ``config_id`` is used as ``reading_id``.
        """
        if not (self.locations.from_configs or self.locations.snapshot):
            return audit.current_state(
                audit.filter_interfaces(self.readings, devices, names), *columns
            )
        reading_id = F.col("config_id").alias("reading_id")
        current_configs_df = configs.current_configs(
            self.config_files, reading_id, "text"
        )
        interfaces_df = audit.filter_interfaces(
            configs.extract_interfaces(current_configs_df), devices, names
        )
        return interfaces_df.select(*audit.INTERFACE_KEY, *columns)

    @cached_property
    def policies(self) -> DataFrame:
        return self.table("address_policies")

    @cached_property
    def config_files(self) -> DataFrame:
        if not self.locations.snapshot:
            return tables.repartition_small_scan(
                self.table("config_files"), "config_id"
            )
        config_dir = self.locations.snapshot.path
        if FileSystem(self.spark, config_dir).is_folder(f"{config_dir}/configs"):
            config_dir = f"{config_dir}/configs"
        files_df = self._as_upload(
            read_text_files(self.spark, config_dir), "file_path", "text"
        )
        config_id = F.xxhash64("network", "snapshot", "uploaded_at", "file_path")
        return files_df.select(config_id.alias("config_id"), "*").withColumnRenamed(
            "file_path", "file_name"
        )

    @property
    def announced_upload(self) -> DataFrame | None:
        """Upload metadata for the snapshot directory, available even if it contains no files."""
        return self._as_upload(self.spark.range(1)) if self.locations.snapshot else None

    def rule_book(
        self,
        value_types: Mapping[str, TypeCheck] | None = None,
        with_terms: bool = True,
    ) -> RuleBook:
        """Load the current rules and vocabularies, along with any custom value types."""
        if not self.locations.rules:
            terms_df = self.table("allowed_values") if with_terms else None
            return RuleBook.from_tables(
                self.table("field_rules"), terms_df, value_types
            )
        file_name = F.substring_index("file_path", "/", -1)
        normalized_name = F.when(
            file_name.endswith("_schema.yml"), file_name
        ).otherwise("vocabularies.yml")
        files_df = (
            read_text_files(self.spark, self.locations.rules)
            .filter(file_name.endswith(".yml"))
            .withColumn(
                "file_path", F.concat(F.lit("schema/current/"), normalized_name)
            )
        )
        schemas_df = materialize(rules.decode_schema_files(files_df))
        if error_row := schemas_df.filter(F.col("parse_error").isNotNull()).first():
            description = (
                f"rules of {error_row.section!r}"
                if error_row.section
                else "vocabularies"
            )
            raise ValueError(
                f"the {description} are unreadable: {error_row.parse_error}"
            )
        return replace(
            rules.revision_rule_book(schemas_df), value_types=value_types or {}
        )

    def earlier_model(self, name: str) -> str | None:
        """Return the directory of the latest model version saved by an upstream job, or None."""
        model_versions = self._earlier and self._earlier.versions(name)
        return (
            model_versions.latest_folder()
            if model_versions and model_versions.exists()
            else None
        )

    def _earlier_result(self, name: str) -> DataFrame | None:
        table = self._earlier and self._earlier.table(name)
        return table.read() if table and table.exists() else None

    @cached_property
    def _earlier(self) -> Results | None:
        upstream_dir = self.locations.earlier
        if upstream_dir and not FileSystem(self.spark, upstream_dir).is_folder(
            upstream_dir
        ):
            raise FileNotFoundError(f"{upstream_dir} is not a folder")
        return Results(self.spark, upstream_dir) if upstream_dir else None

    def _table_folder(self, name: str) -> str:
        if not self.locations.tables:
            raise ValueError(
                f"this job reads the table {name}, but no table folder was given"
            )
        return self.locations.tables

    def _as_upload(self, df: DataFrame, *columns: str) -> DataFrame:
        upload = self.locations.snapshot
        return df.select(
            F.lit(upload.network).alias("network"),
            F.lit(upload.snapshot).alias("snapshot"),
            F.lit(upload.uploaded_at).alias("uploaded_at"),
            *columns,
        )
