"""Parse the manually maintained taxonomy sheet that lists the makes and models to crawl."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    format_string,
    lit,
    lower,
    sequence,
    sort_array,
    struct,
    when,
)

from forecourt.functions.addresses import build_search_url, slugify
from forecourt.functions.text import matches_fully
from forecourt.operators.ordering import Ordering
from forecourt.operators.skew import join_skewed
from forecourt.settings import DEFAULT_SHEET, DEFAULT_SITE, Sheet, SiteConfig

MODEL_KEYS = ["make", "model"]
FACETS = ["year", "body_type", "gear"]


def wanted_models(taxonomy: DataFrame, sheet: Sheet = DEFAULT_SHEET) -> DataFrame:
    """Return one row per model to crawl, taking `year_to` from the model's last valid row."""
    return (
        _validate_rows(taxonomy, sheet)
        .filter("flaw IS NULL")
        .groupBy(*MODEL_KEYS)
        .agg(
            F.max(struct("row_no", "year"))["year"].alias("year_to"),
            F.min("row_no").cast("int").alias("first_row"),
        )
        .withColumns({"make_slug": slugify("make"), "model_slug": slugify("model")})
    )


def with_crawl_order(models: DataFrame) -> DataFrame:
    """Add `plan_order`, ranking models alphabetically by make, then by their first sheet row."""
    ranked = Ordering([], ["make", "first_row", "model"]).numbered(models, "plan_order")
    plan_order = col("plan_order").cast("int")
    return ranked.select(
        *MODEL_KEYS, "year_to", "first_row", plan_order, "make_slug", "model_slug"
    )


def listed_models(taxonomy: DataFrame) -> DataFrame:
    """Return every distinct make and model in the sheet, whether or not it is crawled."""
    return _parse_rows(taxonomy).select(*MODEL_KEYS).dropna().distinct()


def rejected_rows(taxonomy: DataFrame, sheet: Sheet = DEFAULT_SHEET) -> DataFrame:
    """Return crawl-enabled rows that are invalid or superseded, with the rejection `reason`."""
    enabled_rows = _validate_rows(taxonomy, sheet).filter(
        "scrape_setting IS DISTINCT FROM 'No'"
    )
    last_valid_rows = (
        enabled_rows.filter("flaw IS NULL")
        .groupBy(*MODEL_KEYS)
        .agg(F.max("row_no").alias("last_row"))
    )
    reason = expr("coalesce(flaw, IF(row_no < last_row, 'superseded', NULL))")
    return (
        join_skewed(enabled_rows, last_valid_rows, MODEL_KEYS, "left")
        .select(*taxonomy.columns, reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def settings_by_make(taxonomy: DataFrame) -> DataFrame:
    """List each make's models that are excluded, crawled for all years, or crawled up to a year."""
    year_setting = when(col("year").isNotNull(), struct("row_no", "year"))
    models = (
        _parse_rows(taxonomy)
        .dropna(subset=MODEL_KEYS)
        .groupBy(*MODEL_KEYS)
        .agg(
            bool_or(col("scrape_setting") == "No").alias("is_excluded"),
            bool_or(col("scrape_setting") == "All").alias("has_all_years"),
            F.max(year_setting)["year"].alias("year"),
        )
    )

    def concat_entries(condition: Column, entry: Column) -> Column:
        entries = collect_list(when(condition, struct("model", entry.alias("entry"))))
        return array_join(sort_array(entries)["entry"], "|")

    model_with_year = format_string("%s=%04d", "model", "year")
    return models.groupBy("make").agg(
        count("*").alias("n_models"),
        concat_entries(col("is_excluded"), col("model")).alias("excluded_models"),
        concat_entries(col("has_all_years"), col("model")).alias("all_year_models"),
        concat_entries(col("year").isNotNull(), model_with_year).alias(
            "limited_models"
        ),
    )


def facet_values(site: SiteConfig) -> dict[str, Column]:
    """Map each facet, in split order, to the array of values that a search is split by."""
    first_year = lit(site.first_year)
    # Without this guard, `year_to < first_year` would produce a descending sequence.
    years = when(col("year_to") >= first_year, sequence(first_year, "year_to"))
    return dict(zip(FACETS, [years, lit(list(site.body_types)), lit(list(site.gears))]))


def enumerate_facet_searches(
    models: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return every combination of target model, year, body type and gear, with its search URL."""
    # Repartition before exploding, because each model expands to thousands of rows.
    searches = models.repartition(
        models.sparkSession.sparkContext.defaultParallelism, "model"
    )
    for facet, values in facet_values(site).items():
        searches = searches.withColumn(facet, explode(values))
    return searches.select(*MODEL_KEYS, *FACETS, build_search_url(site).alias("url"))


def _parse_rows(taxonomy: DataFrame) -> DataFrame:
    def parse_number(column: str, pattern: str, data_type: str) -> Column:
        return when(matches_fully(column, pattern), col(column).try_cast(data_type))

    return taxonomy.withColumns(
        {
            "make": lower("make_name"),
            "model": lower("model_name"),
            "row_no": parse_number("sheet_row", "[0-9]+", "decimal(38, 0)"),
            "year": parse_number("scrape_setting", "[0-9]{4}", "int"),
        }
    )


def _validate_rows(taxonomy: DataFrame, sheet: Sheet) -> DataFrame:
    """Parse the sheet, adding each row's requested `year` and any validation error (`flaw`)."""
    year = when(col("scrape_setting") == "All", sheet.current_year).otherwise(
        col("year")
    )
    in_range = col("row_no").between(sheet.first_row, sheet.last_row).eqNullSafe(True)
    validation_error = (
        when(~in_range, "out_of_range")
        .when(col("make").isNull(), "no_make")
        .when(col("model").isNull(), "no_model")
        .when(col("year").isNull(), "bad_setting")
    )
    return (
        _parse_rows(taxonomy)
        .withColumn("year", year)
        .withColumn("flaw", validation_error)
    )
