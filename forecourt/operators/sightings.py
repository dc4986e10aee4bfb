"""Deduplicate staged ad observations and derive price history and current state from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lower,
    max_by,
    min_by,
    regexp_extract,
    struct,
)

from forecourt.functions.text import is_valid_record_id, format_utc_date, parse_integer
from forecourt.operators.ordering import Ordering
from forecourt.operators.skew import join_skewed


def deduplicate_by_arrival(staged: DataFrame, *group_keys: str) -> DataFrame:
    """Keep the first row to arrive per ad and `group_keys`. Supports batch and streaming input."""
    keys = [*group_keys, "record_id"]
    payload = struct(*[column for column in staged.columns if column not in keys])
    first_rows = (
        staged.filter(is_valid_record_id())
        .groupBy(*keys)
        .agg(min_by(payload, "row_id").alias("first"))
    )
    return first_rows.select(*keys, "first.*")


def deduplicate_within_batch(staged: DataFrame, *columns: str) -> DataFrame:
    """Keep `columns` of the first row to arrive per batch and ad, and count dropped duplicates."""
    return (
        staged.filter(is_valid_record_id())
        .groupBy("batch_id", "record_id")
        .agg(
            min_by(struct(*columns), "row_id").alias("first"),
            (count_distinct("row_id") - 1).alias("n_dropped"),
        )
        .select("batch_id", "record_id", "first.*", "n_dropped")
    )


def summarise_prices(staged: DataFrame) -> DataFrame:
    """Return each ad's latest, lowest and highest price, regardless of row order or duplicates."""
    return (
        _select_priced_rows(staged)
        .groupBy("record_id")
        .agg(
            max_by("price", struct("scraped_at", "row_id")).alias("latest_price"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
        )
    )


def build_price_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per ad, with each row valid until the next price change."""
    ordering = Ordering(["record_id"], ["scraped_at", "row_id"])
    observations = ordering.sliced(_select_priced_rows(staged).distinct())
    with_neighbours = ordering.with_neighbours(observations, "price", "scraped_at")
    is_new_version = expr("int(price IS DISTINCT FROM previous.price)")
    return (
        ordering.with_totals(with_neighbours, is_new_version)
        .groupBy(
            "record_id", col("running_total").cast("int").alias("version"), "price"
        )
        .agg(
            expr("min(scraped_at) AS valid_from"),
            expr("max(next.scraped_at) FILTER (WHERE next.price != price) AS valid_to"),
            expr("count(*) AS n_sightings"),
            expr(
                "sum(price - previous.price) FILTER (WHERE previous.price != price) AS price_change"
            ),
        )
    )


def filter_to_plan(staged: DataFrame, models: DataFrame) -> DataFrame:
    """Keep rows for target models whose registration year is at most the model's `year_to`."""
    normalized = staged.select(
        "row_id",
        "record_id",
        lower("make_orig").alias("make"),
        lower("model_orig").alias("model"),
        regexp_extract("production_year", r"\A[0-9]{4}", 0)
        .try_cast("int")
        .alias("year"),
    )
    return (
        join_skewed(normalized, models, ["make", "model"])
        .filter("year <= year_to")
        .select("row_id", "record_id", "make", "model", "year", "year_to")
        .distinct()
    )


def get_current_state(listings: DataFrame) -> DataFrame:
    """Return the date, price and mileage of each ad's latest warehouse record."""
    snapshot = struct(
        col("date_scraped").alias("last_seen"),
        parse_integer("price").alias("price"),
        parse_integer("mileage").alias("mileage"),
    )
    latest = (
        listings.dropna(subset="record_id")
        .groupBy("record_id")
        .agg(F.max(snapshot).alias("load"))
    )
    return latest.select("record_id", "load.*")


def merge_sightings(state: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert each ad's latest observation into `state` and record the resulting `action`.

    `state` is the output of `get_current_state`. Observations older than the stored state are
    ignored, and nulls do not overwrite stored values.
    """
    observation = struct(
        format_utc_date("scraped_at").alias("last_seen"), "price", "mileage"
    )
    updates = (
        staged.filter(is_valid_record_id())
        .groupBy("record_id")
        .agg(max_by(observation, struct("scraped_at", "row_id")).alias("new"))
    )
    existing = state.select(
        "record_id", struct("last_seen", "price", "mileage").alias("old")
    )
    return (
        existing.join(updates, "record_id", "full")
        .withColumn("new", expr("IF(new.last_seen < old.last_seen, NULL, new)"))
        .selectExpr(
            "record_id",
            *[
                f"coalesce(new.{name}, old.{name}) AS {name}"
                for name in ("last_seen", "price", "mileage")
            ],
            "old",
        )
        .withColumn(
            "action",
            expr("""CASE WHEN old IS NULL THEN 'inserted'
                        WHEN price <=> old.price AND mileage <=> old.mileage THEN 'unchanged'
                        ELSE 'updated' END"""),
        )
        .drop("old")
    )


def find_repriced_ads(cards: DataFrame, listings: DataFrame) -> DataFrame:
    """Return stored ads whose latest card price differs from their latest warehouse price."""
    stored_prices = (
        listings.select(
            "record_id", "date_scraped", parse_integer("price").alias("price")
        )
        .dropna()
        .groupBy("record_id")
        .agg(F.max(struct("date_scraped", "price"))["price"].alias("stored_price"))
    )
    latest_cards = (
        cards.withColumn("price", parse_integer("price"))
        .dropna(subset=["guid", "price"])
        .groupBy(col("guid").alias("record_id"))
        .agg(F.max(struct("fetched_at", "fetch_id", "position", "price")).alias("card"))
    )
    return (
        stored_prices.join(latest_cards, "record_id")
        .filter("card.price != stored_price")
        .selectExpr(
            "record_id",
            "stored_price",
            "card.price AS card_price",
            "card.price - stored_price AS price_change",
            "card.fetched_at AS seen_at",
        )
    )


def _select_priced_rows(staged: DataFrame) -> DataFrame:
    priced_rows = staged.filter(is_valid_record_id() & col("price").isNotNull())
    return priced_rows.select("record_id", "scraped_at", "row_id", "price")
