"""Streaming jobs for section submissions, config uploads, and outages that follow changes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.functions import config_text, interfaces, times
from netsieve.functions.arrays import length_of
from netsieve.operators import configs, history, submissions, validation
from netsieve.operators.configs import DEVICE_KEY
from netsieve.operators.skew import join_lookup
from netsieve.session import materialize
from netsieve.sources.fleet import Fleet, Source
from netsieve.sources.logs import BatchLog
from netsieve.sources.results import Results
from netsieve.sources.run_history import RunHistory
from netsieve.streaming.runner import DEFAULT_OPTIONS, StreamDeduplicator, StreamOptions

OUTAGE_WINDOW = timedelta(minutes=30)


def stream_validate_submissions(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Validate incoming submissions, writing exactly one verdict each to ``submission_verdicts``.

    Sections without rules are SKIPPED. Failed submissions are quarantined in ``failed_submissions``
    with their findings but without their text, which may contain secrets.
    """
    fleet = Fleet(spark, source)
    results = Results(spark, out_dir)
    verdict_log = results.log("submission_verdicts")
    quarantine_log = results.log("failed_submissions")
    rule_book = fleet.rule_book()
    submission_stream = fleet.stream("section_docs", options.files_per_batch)
    deduplicator = StreamDeduplicator(
        results, "judged_submission_ids", "submission_id", "submitted_at"
    )
    findings = F.col("findings")

    def validate_batch(batch: DataFrame, batch_id: int) -> None:
        new_submissions = deduplicator.of(batch, batch_id)
        verdicts = submissions.validate_submissions(
            new_submissions, rule_book, keep_unruled=True
        ).withColumns(
            {
                "status": F.when(findings.isNull(), "SKIPPED").otherwise(
                    validation.validation_status(findings)
                ),
                "n_errors": length_of(findings),
                "rules": F.coalesce(
                    F.sort_array(F.array_distinct(findings["rule"])), F.array()
                ),
            }
        )
        stored = verdict_log.append(verdicts, batch_id)
        quarantine_log.append(stored.filter(F.col("status") == "FAILED"), batch_id)

    return options.run(
        submission_stream, validate_batch, results, "submission_verdicts"
    ).drop("findings")


def stream_config_changes(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Track changes to each device's config content in ``device_changes``.

    Comments and line endings are ignored. A late file can fall between two already processed, so
    every file's digest is logged in ``config_digests``. Counts for the devices in a batch are
    recomputed from ``config_runs``, which has one row per run of unchanged content.
    """
    results = Results(spark, out_dir)
    run_history = RunHistory(
        results, "config_runs", "config_digests", history.UPLOADS, ["digest"]
    )
    files = configs.with_host(
        Fleet(spark, source).stream("config_files", options.files_per_batch)
    )
    digest = config_text.content_digest(F.col("text")).alias("digest")

    def upsert_device_changes(batch: DataFrame, batch_id: int) -> None:
        df = materialize(batch)
        affected_devices = df.select(DEVICE_KEY).distinct()
        runs = join_lookup(
            run_history.merge(df), affected_devices, DEVICE_KEY, "left_semi"
        )
        device_changes = history.config_changes(runs, run_history.rows_since(df))
        results.log("device_changes", DEVICE_KEY).append(device_changes, batch_id)

    digests = files.select(*DEVICE_KEY, "uploaded_at", "config_id", digest)
    return options.run(digests, upsert_device_changes, results, "device_changes")


def stream_change_outages(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Append down readings within 30 minutes after a change to their host to ``change_outages``.

    Both streams are logged in 30-minute slots, and new rows on each side are joined to the other
    side's logged rows in the same slots, so either may arrive first. To avoid skew, a busy host's
    changes are replicated across partitions instead of shuffling its readings to one task.
    """
    fleet = Fleet(spark, source)
    results = Results(spark, out_dir)
    day = times.utc_date(
        F.timestamp_micros(F.col("slot") * times.to_micros(OUTAGE_WINDOW))
    )
    change_log = results.log("change_log", day=day)
    outage_log = results.log("outage_log", day=day)
    first_slot = times.slot(F.col("submitted_at"), OUTAGE_WINDOW)
    changes = (
        fleet.stream("section_docs", options.files_per_batch)
        .drop("doc")
        .withColumn("slot", F.explode(F.array(first_slot, first_slot + 1)))
    )
    outages = (
        fleet.stream("interface_readings", options.files_per_batch)
        .filter(interfaces.is_down())
        .select("reading_id", "host", "interface", "polled_at")
        .withColumn("slot", times.slot(F.col("polled_at"), OUTAGE_WINDOW))
    )

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        df = materialize(batch.distinct())

        def append_new_rows(log: BatchLog, columns: list[str]) -> DataFrame:
            side_df = df.select(columns).dropna(subset=columns[0])
            new_rows = side_df.join(
                log.on_days_of(side_df, batch_id), [columns[0], "slot"], "left_anti"
            )
            return log.append(new_rows, batch_id)

        new_changes = append_new_rows(change_log, changes.columns)
        new_outages = append_new_rows(outage_log, outages.columns)
        old_changes = change_log.on_days_of(new_outages, before=batch_id)
        all_outages = outage_log.on_days_of(new_changes, before=batch_id + 1)
        matches = _join_changes_to_outages(new_changes, all_outages).union(
            _join_changes_to_outages(old_changes, new_outages)
        )
        results.log("change_outages").append(matches, batch_id)

    combined_stream = changes.unionByName(outages, allowMissingColumns=True)
    return options.run(combined_stream, join_batch, results, "change_outages")


def _join_changes_to_outages(changes: DataFrame, outages: DataFrame) -> DataFrame:
    """Join each change to the outages on its host that follow within ``OUTAGE_WINDOW``."""
    lag_micros = times.micros_between(F.col("submitted_at"), F.col("polled_at"))
    return (
        join_lookup(outages, changes, ["host", "slot"])
        .filter(lag_micros.between(0, times.to_micros(OUTAGE_WINDOW)))
        .withColumn("lag_seconds", times.micros_to_seconds(lag_micros))
        .select(
            "submission_id", "reading_id", "host", "section", "interface", "lag_seconds"
        )
    )
