"""Streaming jobs that monitor the crawl's search and detail fetch logs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    unix_micros,
    window,
)

from forecourt.functions.addresses import is_result_page
from forecourt.functions.fetches import is_blocked, is_readable
from forecourt.operators.search_pages import extract_cards
from forecourt.operators.skew import bloom_prefilter
from forecourt.session import materialise
from forecourt.settings import DEFAULT_SITE, SiteConfig
from forecourt.sources.keyed_table import KeyedTable
from forecourt.sources.storage import output_folder
from forecourt.streaming.runner import (
    AVAILABLE_NOW,
    BatchLog,
    TriggerConfig,
    build_update_writer,
)

_LINK_KEYS = ["run_id", "ad_url"]
_BURST_SCHEMA = "run_id bigint, first_at timestamp, last_at timestamp, n_failures bigint, n_blocked bigint"
_MATCH_SCHEMA = """
    search_fetch_id bigint, position int, detail_fetch_id bigint, guid string, delay_ms bigint,
    readable boolean
"""


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count readable, blocked, unanswered and retried fetches by hour. Writes `fetch_health`.

    State grows by only two rows per hour, so no watermark is needed and late data is never dropped.
    """
    out_dir = output_folder(spark, out_dir, "stream_fetch_health")
    hourly_counts = (
        _stream_fetch_outcomes(spark, data_dir, pace)
        .groupBy("kind", window("fetched_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            expr("count(*) AS n_fetches"),
            expr("count_if(is_readable) AS n_readable"),
            expr("count_if(is_blocked) AS n_blocked"),
            expr("count_if(http_status IS NULL) AS n_no_answer"),
            expr(
                "count_if(NOT (is_readable OR is_blocked OR http_status IS NULL)) AS n_other"
            ),
            expr("count_if(attempts > 1) AS n_retried"),
        )
    )
    table = KeyedTable(
        spark, f"{out_dir}/fetch_health", hourly_counts.schema, ("kind", "hour_start")
    )
    pace.run(build_update_writer(hourly_counts, table.upsert), out_dir)
    return table.read()


def stream_failure_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    gap_seconds: int = 60,
) -> DataFrame:
    """Sessionise each run's failed fetches into bursts to detect blocking. Writes `bursts`.

    Each micro-batch counts failures in tumbling windows (slots) of `gap_seconds`, so a slot belongs
    to exactly one burst, then merges the stored slots of the affected runs. Unlike a session
    window, this needs no streaming state or watermark, and a late failure can merge two bursts.
    """
    out_dir = output_folder(spark, out_dir, "stream_failure_bursts")
    slot_log = BatchLog(spark, f"{out_dir}/slots")
    bursts = KeyedTable(spark, f"{out_dir}/bursts", _BURST_SCHEMA, ("run_id",))
    slot = window("fetched_at", f"{gap_seconds} seconds")["start"].alias("slot")

    def process_batch(failures: DataFrame, batch_id: int) -> None:
        slot_counts = failures.groupBy("run_id", slot).agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("n_failures"),
            count_if("is_blocked").alias("n_blocked"),
        )
        new_slots = slot_log.add(batch_id, slot_counts)
        previous_slots = bloom_prefilter(
            slot_log.before(batch_id, new_slots.schema), new_slots, ["run_id"]
        )
        bursts.upsert(
            _merge_slots_into_bursts(
                _aggregate_failure_counts(new_slots.union(previous_slots), "slot"),
                gap_seconds,
            )
        )

    failed_fetches = _stream_fetch_outcomes(spark, data_dir, pace).filter(
        "NOT is_readable"
    )
    pace.run(failed_fetches.writeStream.foreachBatch(process_batch), out_dir)
    return bursts.read()


def stream_card_detail_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    within_seconds: int = 300,
    site: SiteConfig = DEFAULT_SITE,
) -> DataFrame:
    """Join cards to their subsequent detail fetches and compute the delay. Writes `matches`.

    Previous rows are stored in the `cards` and `details` tables rather than in executor state. Each
    micro-batch prefilters them by its join keys and time range, and late data is still matched.
    """
    out_dir = output_folder(spark, out_dir, "stream_card_detail_join")
    card_log, detail_log, match_log = (
        BatchLog(spark, f"{out_dir}/{table}")
        for table in ("cards", "details", "matches")
    )
    # Use epoch microseconds: Parquet has no statistics for Spark's default timestamp encoding.
    event_time = unix_micros("fetched_at").alias("time")
    max_delay_micros = within_seconds * 1_000_000
    cards = extract_cards(
        pace.read(spark, data_dir, "search_pages").filter(is_result_page()), site
    )
    cards = cards.select(*_LINK_KEYS, "fetch_id", event_time, "position", "guid")
    details = pace.read(spark, data_dir, "detail_pages").withColumnRenamed(
        "url", "ad_url"
    )
    details = details.select(
        *_LINK_KEYS, "fetch_id", event_time, is_readable().alias("readable")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialise(batch)
        new_cards = card_log.add(
            batch_id, batch.filter("readable IS NULL").select(cards.columns)
        )
        new_details = detail_log.add(
            batch_id, batch.dropna(subset="readable")[details.columns]
        )
        previous_cards = _filter_to_time_range(
            card_log.before(batch_id, cards.schema), new_details, max_delay_micros
        )
        previous_details = _filter_to_time_range(
            detail_log.before(batch_id, details.schema), new_cards, max_delay_micros
        )
        matches = _join_cards_to_details(
            new_cards, new_details.union(previous_details), max_delay_micros
        )
        match_log.add(
            batch_id,
            matches.union(
                _join_cards_to_details(previous_cards, new_details, max_delay_micros)
            ),
        )

    events = cards.unionByName(details, allowMissingColumns=True).dropna(
        subset="ad_url"
    )
    pace.run(events.writeStream.foreachBatch(process_batch), out_dir)
    return match_log.read(_MATCH_SCHEMA)


def _stream_fetch_outcomes(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    """Union both fetch logs into one stream, adding `kind` and status flags and dropping `html`."""
    search, detail = (
        pace.read(spark, data_dir, f"{kind}_pages").withColumn("kind", lit(kind))
        for kind in ("search", "detail")
    )
    status_flags = {"is_readable": is_readable(), "is_blocked": is_blocked()}
    return search.unionByName(detail).withColumns(status_flags).drop("html")


def _filter_to_time_range(
    previous_rows: DataFrame, new_rows: DataFrame, max_delay_micros: int
) -> DataFrame:
    """Return the previous rows that may match `new_rows`. The time filter enables file skipping."""
    min_time, max_time = new_rows.agg(
        F.min("time") - max_delay_micros, F.max("time") + max_delay_micros
    ).first()
    return bloom_prefilter(
        previous_rows.filter(col("time").between(lit(min_time), lit(max_time))),
        new_rows,
        _LINK_KEYS,
    )


def _join_cards_to_details(
    cards: DataFrame, details: DataFrame, max_delay_micros: int
) -> DataFrame:
    # Add the time slot to the join key so a frequently fetched URL only joins cards close in time.
    slot = expr(f"time DIV {max(max_delay_micros, 1)}")
    binned_cards = cards.withColumn("slot", explode(array(slot, slot + 1)))
    return (
        binned_cards.withColumnsRenamed(
            {"fetch_id": "search_fetch_id", "time": "shown"}
        )
        .join(details.withColumn("slot", slot), [*_LINK_KEYS, "slot"])
        .filter(f"time - shown BETWEEN 0 AND {max_delay_micros}")
        .selectExpr(
            "search_fetch_id",
            "position",
            "fetch_id AS detail_fetch_id",
            "guid",
            "(time - shown) DIV 1000 AS delay_ms",
            "readable",
        )
    )


def _merge_slots_into_bursts(slots: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge adjacent slots into bursts. A run has at most one slot per `gap_seconds` interval."""
    run_window = Window.partitionBy("run_id").orderBy("slot")
    gap_micros = unix_micros("first_at") - unix_micros(lag("last_at").over(run_window))
    with_burst_ids = slots.withColumn(
        "starts_burst", gap_micros > gap_seconds * 1_000_000
    ).withColumn("burst", count_if("starts_burst").over(run_window))
    return _aggregate_failure_counts(with_burst_ids, "burst").drop("burst")


def _aggregate_failure_counts(slot_counts: DataFrame, group_column: str) -> DataFrame:
    return slot_counts.groupBy("run_id", group_column).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_failures").alias("n_failures"),
        F.sum("n_blocked").alias("n_blocked"),
    )
