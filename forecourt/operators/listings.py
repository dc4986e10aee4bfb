"""Profiling, type casting and deduplication for the all-string warehouse."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lag,
    length,
    lit,
    lpad,
    nullif,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)

from forecourt.functions.text import (
    normalize_name,
    matches_fully,
    parse_measurement,
    extract_year_month,
    parse_registration_date,
)
from forecourt.operators.skew import top_n_per_key
from forecourt.schema import RECORD_COLUMNS

# Postal code length for each country in the marketplace.
_ZIP_WIDTHS = {5: ("DE", "ES", "FR", "IT"), 4: ("AT", "BE", "LU", "NL")}

# Placeholders that sellers enter for a missing number or date.
_MISSING_VALUE_MARKERS = ("", "-", "new", "on request", "unknown")

_NUMBER_TYPES = {
    "price": "bigint",
    "mileage": "bigint",
    "kw": "int",
    "seats": "int",
    "cylinders_volume": "int",
    "weight": "int",
}


def compute_column_completeness(df: DataFrame, **group_by: Column) -> DataFrame:
    """Count the non-null values in each column of `df`, optionally grouped by `group_by`."""
    quoted_columns = [f"`{column.replace('`', '``')}`" for column in df.columns]
    counts = df.groupBy(*[value.alias(name) for name, value in group_by.items()]).agg(
        count("*").alias("n_rows"),
        expr(
            f"array({', '.join(f'count({column})' for column in quoted_columns)}) AS filled"
        ),
    )
    return counts.select("*", posexplode("filled").alias("index", "n_filled")).select(
        *group_by,
        get(lit(df.columns), "index").alias("column_name"),
        (col("index") + 1).alias("position"),
        "n_rows",
        "n_filled",
    )


def compute_monthly_fill_rates(listings: DataFrame) -> DataFrame:
    """Compute monthly fill rates per column; `dropped` flags a month-over-month drop above 50%."""
    month_window = Window.partitionBy("column_name").orderBy("month")
    return (
        compute_column_completeness(listings, month=extract_year_month("date_scraped"))
        .drop("position")
        .withColumn("fill_rate", col("n_filled") / col("n_rows"))
        .withColumn("previous_rate", lag("fill_rate").over(month_window))
        .withColumn("dropped", expr("coalesce(fill_rate < previous_rate / 2, false)"))
    )


def zero_pad_zip() -> Column:
    """Restore the leading zeros that `location_zip` lost when it was parsed as a number."""
    country = col("location_country_code")
    width = coalesce(
        *[when(country.isin(*codes), n) for n, codes in _ZIP_WIDTHS.items()]
    )
    needs_padding = matches_fully("location_zip", "[0-9]+") & (
        length("location_zip") < width
    )
    return when(needs_padding, lpad("location_zip", width, "0")).otherwise(
        col("location_zip")
    )


def typed(listings: DataFrame) -> DataFrame:
    """Cast numeric, date and boolean columns, counting each row's parse failures in `n_invalid`."""
    raw_columns = [*_NUMBER_TYPES, "production_year", "vehicle_hadaccident"]
    typed_columns = [*_NUMBER_TYPES, "first_registration", "had_accident"]
    parsed = listings.select(
        "record_id",
        "date_scraped",
        *[
            parse_measurement(column).cast(dtype).alias(column)
            for column, dtype in _NUMBER_TYPES.items()
        ],
        parse_registration_date("production_year").alias("first_registration"),
        expr("map('True', true, 'False', false)[vehicle_hadaccident] AS had_accident"),
        zero_pad_zip().alias("location_zip"),
        _count_non_null(raw_columns).alias("n_texts"),
    )
    return parsed.withColumn(
        "n_invalid", col("n_texts") - _count_non_null(typed_columns)
    ).drop("n_texts")


def get_latest_specifications(listings: DataFrame) -> DataFrame:
    """Return typed vehicle, price, location and seller fields from each ad's latest load.

    `n_unreadable` counts the numbers and dates that are present but cannot be parsed, and
    `first_seen` is the date of the ad's first load.
    """
    parsed_values = {
        column: parse_measurement(column) for column in ("price", "mileage", "kw")
    }
    parsed_values["production_year"] = parse_registration_date("production_year")
    parse_failures = [
        ~normalize_name(column).isin(*_MISSING_VALUE_MARKERS) & value.isNull()
        for column, value in parsed_values.items()
    ]
    load = struct(
        "date_scraped",
        nullif("seller_id", lit("")).alias("seller_id"),
        normalize_name("make_orig").alias("make"),
        normalize_name("model_orig").alias("model"),
        parse_registration_date("production_year").alias("registered"),
        *[
            parse_measurement(column).alias(column)
            for column in ("price", "mileage", "kw")
        ],
        nullif(normalize_name("color_exterior"), lit("")).alias("colour"),
        nullif("location_country_code", lit("")).alias("country"),
        substring(zero_pad_zip(), 1, 2).alias("postal_area"),
        sum(flag.eqNullSafe(True).cast("int") for flag in parse_failures).alias(
            "n_unreadable"
        ),
    )
    loads = listings.dropna(subset="record_id").select("record_id", load.alias("load"))
    first_seen = F.min(col("load.date_scraped").try_cast("date")).alias("first_seen")
    ads = loads.groupBy("record_id").agg(F.max("load").alias("load"), first_seen)
    return ads.select("record_id", "load.*", "first_seen")


def first_loads(listings: DataFrame) -> DataFrame:
    """Deduplicate to the earliest full row per ad, counting the dropped rows in `n_removed`.

    The date is the record's first column, so the minimum struct is the earliest row, and the
    remaining columns break ties deterministically.
    """
    ads = listings.dropna(subset="record_id").groupBy("record_id")
    earliest_row = F.min(struct(*RECORD_COLUMNS))
    n_removed = count("*") - 1
    return ads.agg(earliest_row.alias("kept"), n_removed.alias("n_removed")).select(
        "kept.*", "n_removed"
    )


def sample_per_make(listings: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample `size` ads per make by seeded hash, independently of partitioning and row order."""
    ads = (
        listings.dropna(subset=["record_id", "make_orig"])
        .groupBy(normalize_name("make_orig").alias("make"), "record_id")
        .agg(F.min("ad_url").alias("ad_url"))
    )
    hashed_ads = ads.withColumn("lot", xxhash64(lit(seed), "make", "record_id"))
    sampled_ads = top_n_per_key(hashed_ads, ["make"], ["lot", "record_id"], size).drop(
        "lot"
    )
    return sampled_ads.join(ads.groupBy("make").agg(count("*").alias("n_ads")), "make")


def _count_non_null(columns: list[str]) -> Column:
    return expr(" + ".join(f"int({column} IS NOT NULL)" for column in columns))
