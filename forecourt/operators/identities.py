"""Entity resolution for ads: sellers, businesses, catalogue models and individual vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat, count, count_distinct, struct

from forecourt.functions.text import normalize_name, parse_integer
from forecourt.operators.components import find_linked_groups
from forecourt.operators.skew import most_frequent, join_skewed
from forecourt.session import materialise


def sellers(listings: DataFrame) -> DataFrame:
    """Return one row per seller, with the most frequent name and type across its ads."""
    ads = listings.dropna(subset=["seller_id", "record_id"])

    def get_mode_per_seller(column: str, alias: str) -> DataFrame:
        return (
            ads.groupBy("seller_id", column)
            .agg(count_distinct("record_id").alias("n_ads"))
            .groupBy("seller_id")
            .agg(most_frequent(column, "n_ads").alias(alias))
        )

    activity = ads.groupBy("seller_id").agg(
        bool_or(col("seller_isdealer").eqNullSafe("True")).alias("is_dealer"),
        count_distinct("record_id").alias("n_ads"),
        count_distinct(normalize_name("make_orig")).alias("n_makes"),
        F.min("date_scraped").alias("first_seen"),
        F.max("date_scraped").alias("last_seen"),
    )
    return (
        get_mode_per_seller("seller_companyname", "company_name")
        .join(get_mode_per_seller("seller_type", "seller_type"), "seller_id")
        .join(activity, "seller_id")
    )


def build_model_catalog(listings: DataFrame) -> DataFrame:
    """Return the site's make and model ids, each with its most frequent spelling across ads."""
    id_columns = ["make_id", "model_id"]
    ads = listings.select(
        parse_integer("source_makeid").alias("make_id"),
        parse_integer("source_modelid").alias("model_id"),
        col("make_orig").alias("make_name"),
        col("model_orig").alias("model_name"),
        "record_id",
    ).dropna()
    n_ads = count_distinct("record_id").alias("n_ads")
    names = (
        ads.groupBy(*id_columns, "make_name", "model_name")
        .agg(n_ads)
        .groupBy(*id_columns)
        .agg(
            most_frequent(struct("make_name", "model_name"), "n_ads").alias("usual"),
            count("*").alias("n_spellings"),
        )
    )
    totals = ads.groupBy(*id_columns).agg(n_ads)
    return names.join(totals, id_columns).select(
        *id_columns, "usual.*", "n_ads", "n_spellings"
    )


def resolve_seller_groups(listings: DataFrame) -> DataFrame:
    """Group seller accounts that are transitively linked by shared phone numbers or dealer pages."""
    ads = listings.dropna(subset="seller_id").withColumnRenamed("seller_id", "member")
    contacts = (
        ads.unpivot("member", ["seller_phone", "seller_link"], "kind", "contact")
        .filter("contact != ''")
        .select("member", concat("kind", "contact").alias("value"))
    )
    accounts = materialise(_assign_groups(ads, find_linked_groups(contacts)))
    group_ad_counts = (
        join_skewed(ads, accounts, ["member"])
        .groupBy("group_id")
        .agg(count_distinct("record_id").alias("n_group_ads"))
    )
    return join_skewed(accounts, group_ad_counts, ["group_id"]).selectExpr(
        "member AS seller_id", "group_id", "group_size AS n_sellers", "n_group_ads"
    )


def find_relisted_vehicles(
    listings: DataFrame, max_ads_per_value: int = 20
) -> DataFrame:
    """Assign one `vehicle_id` to all ads linked by a shared image or seller offer number.

    Values on more than `max_ads_per_value` ads are ignored as stock images or placeholder numbers.
    """
    ads = listings.dropna(subset="record_id").withColumnRenamed("record_id", "member")
    # The length prefix avoids key collisions, e.g. seller 1 with number 23 and seller 12 with number 3.
    offer_key_sql = (
        "length(seller_id) || ':' || nullif(seller_id, '') || nullif(source_id, '')"
    )
    match_keys = ads.selectExpr(
        "member",
        f"explode(array('picture:' || nullif(ad_img, ''), {offer_key_sql})) AS value",
    ).dropna()
    vehicles = _assign_groups(ads, find_linked_groups(match_keys, max_ads_per_value))
    return vehicles.toDF("record_id", "vehicle_id", "n_ads")


def _assign_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each distinct `member` to its group. Unlinked members form singleton groups."""
    return (
        df.select("member")
        .distinct()
        .join(groups, "member", "left")
        .selectExpr(
            "member",
            "coalesce(group_id, member) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
