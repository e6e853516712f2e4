"""Streaming jobs over interface readings: current state, policy counts and link flaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netsieve.functions import interfaces, times
from netsieve.operators import audit
from netsieve.operators.audit import INTERFACE_KEY, READING_ORDER
from netsieve.operators.skew import join_lookup
from netsieve.session import materialize
from netsieve.sources.fleet import Fleet, Source
from netsieve.sources.results import Results
from netsieve.streaming.runner import DEFAULT_OPTIONS, StreamDeduplicator, StreamOptions

MAX_DELAY = timedelta(hours=24)
FLAP_GAP = timedelta(minutes=20)
MIN_FLAP_READINGS = 3


def _read_readings_stream(
    spark: SparkSession, source: Source, options: StreamOptions
) -> DataFrame:
    return Fleet(spark, source).stream("interface_readings", options.files_per_batch)


def _is_too_late() -> Column:
    return times.micros_between(
        F.col("polled_at"), F.col("received_at")
    ) > times.to_micros(MAX_DELAY)


def stream_interface_state(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Upsert each interface's latest reading into ``interface_state``.

    The state has one row per interface. Duplicate and late readings never replace a newer one.
    """
    results = Results(spark, out_dir)
    state_log = results.log("interface_state", INTERFACE_KEY)
    reading = F.struct(
        "reading_id", "polled_at", "active", "admin_up", "primary_address", "mtu"
    )
    state = (
        _read_readings_stream(spark, source, options)
        .groupBy(INTERFACE_KEY)
        .agg(
            F.max_by(reading, F.struct(*READING_ORDER)).alias("latest"),
            F.min("polled_at").alias("first_polled_at"),
            F.max(F.when(interfaces.is_up(), F.col("polled_at"))).alias("last_up_at"),
        )
        .select(*INTERFACE_KEY, "latest.*", "first_polled_at", "last_up_at")
    )

    def upsert_state(updates: DataFrame, batch_id: int) -> None:
        if state_log.has_batch(batch_id):
            # Force evaluation on replay: Spark commits a batch's state only if all rows are computed.
            updates.write.format("noop").mode("append").save()
        state_log.append(updates, batch_id)

    return options.run(state, upsert_state, results, "interface_state", mode="update")


def _select_audit_columns(readings: DataFrame) -> DataFrame:
    """Select only the columns needed for the counts, since deduplication shuffles every reading.

    Readings that arrive too late are stored in full, so only they keep the other columns in ``rest``.
    """
    required_columns = [
        "reading_id",
        "polled_at",
        "network",
        "interface",
        "primary_network",
    ]
    return readings.select(
        *required_columns,
        interfaces.violates_policy(F.lit(True)).alias("offends_inside"),
        interfaces.violates_policy(F.lit(False)).alias("offends_outside"),
        interfaces.is_up().alias("is_up"),
        _is_too_late().alias("is_late"),
        F.when(
            _is_too_late(), F.struct(*readings.drop(*required_columns).columns)
        ).alias("rest"),
    )


def stream_policy_audit(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Incrementally count checked readings and violations per day, network and policy.

    Counts are written to ``daily_policy_counts``. Readings received more than 24 hours after they
    were polled are excluded and written to ``late_readings``.
    """
    results = Results(spark, out_dir)
    keys = ["day", "network", "policy_id"]
    count_log = results.log("daily_policy_counts", keys, F.col("day"))
    deduplicator = StreamDeduplicator(
        results, "audited_reading_ids", "reading_id", "polled_at"
    )
    is_late = F.col("is_late")
    is_violation = F.when(F.col("in_supernet"), F.col("offends_inside")).otherwise(
        F.col("offends_outside")
    )
    count_conditions = {
        "n_checked": F.lit(True),
        "n_offending": is_violation,
        "n_not_up": is_violation & ~F.col("is_up"),
    }

    def upsert_counts(batch: DataFrame, batch_id: int) -> None:
        new_readings = deduplicator.of(_select_audit_columns(batch), batch_id)
        late_readings = new_readings.filter(is_late).select("*", "rest.*")[
            batch.columns
        ]
        results.log("late_readings").append(late_readings, batch_id)
        counts = materialize(
            audit.with_policies(
                new_readings.filter(~is_late), Fleet(spark, source).policies
            )
            .withColumn("day", times.utc_date(F.col("polled_at")))
            .groupBy(keys)
            .agg(
                *[
                    F.count_if(condition).alias(name)
                    for name, condition in count_conditions.items()
                ]
            )
        )
        previous_counts = count_log.on_days_of(counts, batch_id).join(
            counts.select(keys), keys, "left_semi"
        )
        totals = [F.sum(name).alias(name) for name in count_conditions]
        count_log.append(
            counts.unionByName(previous_counts).groupBy(keys).agg(*totals), batch_id
        )

    return options.run(
        _read_readings_stream(spark, source, options),
        upsert_counts,
        results,
        "daily_policy_counts",
    )


def _span_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_down").alias("n_down"),
    ]


def _merge_spans_into_bursts(spans: DataFrame) -> DataFrame:
    """Sessionize spans of down readings, merging those that overlap or are within ``FLAP_GAP``.

    Spans that start in the same ``FLAP_GAP``-wide slot are pre-aggregated, which leaves at most 72
    per interface per day.
    """
    slot = times.slot(F.col("started_at"), FLAP_GAP).alias("slot")
    window = Window.partitionBy(INTERFACE_KEY).orderBy("slot")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = times.micros_between(previous_end, F.col("started_at"))
    return (
        spans.groupBy(*INTERFACE_KEY, slot)
        .agg(*_span_aggregates())
        .withColumn("is_new", gap_micros > times.to_micros(FLAP_GAP))
        .withColumn("burst", F.count_if("is_new").over(window))
        .groupBy(*INTERFACE_KEY, "burst")
        .agg(*_span_aggregates())
        .drop("burst")
    )


def stream_link_flaps(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Track bursts of 3 or more down readings at most 20 minutes apart in ``link_flaps``.

    A session window would not emit a burst until the watermark closes it. Instead, bursts of any
    size are logged in ``down_bursts``, partitioned by end date, and each batch extends those near
    its readings. Open bursts are therefore visible, and a late reading can merge two bursts.
    """
    results = Results(spark, out_dir)
    keys = [*INTERFACE_KEY, "ended_at"]
    burst_log = results.log("down_bursts", keys, times.utc_date(F.col("ended_at")))
    flap_log = results.log("link_flaps", keys)
    is_flap = F.col("n_down") >= MIN_FLAP_READINGS
    deduplicator = StreamDeduplicator(
        results, "down_reading_ids", "reading_id", "polled_at"
    )

    def to_span_columns(timestamp: Column) -> list[Column]:
        n_down = F.lit(1).cast("long")
        return [
            timestamp.alias("started_at"),
            timestamp.alias("ended_at"),
            n_down.alias("n_down"),
        ]

    def upsert_bursts(batch: DataFrame, batch_id: int) -> None:
        new_readings = deduplicator.of(batch, batch_id)
        polled_at = F.col("polled_at")
        lookback_start = F.timestamp_micros(
            F.unix_micros(polled_at) - times.to_micros(FLAP_GAP)
        )
        recent = burst_log.since_first_day_of(
            new_readings.select(*INTERFACE_KEY, *to_span_columns(lookback_start)),
            batch_id,
        )
        existing = join_lookup(
            recent,
            new_readings.select(INTERFACE_KEY).distinct(),
            INTERFACE_KEY,
            "left_semi",
        )
        merged = materialize(
            _merge_spans_into_bursts(
                existing.unionByName(
                    new_readings.select(*INTERFACE_KEY, *to_span_columns(polled_at))
                )
            )
        )
        upserts = merged.subtract(existing)
        deletes = existing.join(merged, keys, "left_anti")
        burst_log.append(upserts, batch_id, deletes)
        flap_log.append(upserts.filter(is_flap), batch_id, deletes.filter(is_flap))

    down_readings = _read_readings_stream(spark, source, options).filter(
        interfaces.is_down() & ~_is_too_late()
    )
    return options.run(
        down_readings.select(*INTERFACE_KEY, *READING_ORDER),
        upsert_bursts,
        results,
        "link_flaps",
    )
