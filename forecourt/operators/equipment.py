"""Extract equipment entries from ads and find features that frequently occur together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    expr,
    schema_of_variant,
    size,
    sort_array,
)

from forecourt.session import materialise_with_metrics


def extract_equipment_entries(records: DataFrame) -> DataFrame:
    """Extract distinct `category`, `entry` and `origin` rows from each record's JSON `options`.

    A document lists features as objects with an id, while a page section has a single string for
    a whole category. Values with any other structure are ignored.
    """
    categories = records.selectExpr(
        "record_id",
        "explode(try_cast(try_parse_json(options) AS map<string, variant>)) AS (category, content)",
    )
    feature_ids_sql = "transform(try_cast(content AS array<variant>), item -> try_variant_get(item, '$.id'))"
    return (
        categories.withColumn("is_text", schema_of_variant("content") == "STRING")
        .withColumn(
            "entry", expr(f"explode(IF(is_text, array(content), {feature_ids_sql}))")
        )
        .filter(schema_of_variant("entry") == "STRING")
        .selectExpr(
            "record_id",
            "category",
            "string(entry) AS entry",
            "IF(is_text, 'section', 'document') AS origin",
        )
        .distinct()
    )


def find_frequent_itemsets(
    features: DataFrame, min_support: float = 0.05, min_ads: int = 10
) -> DataFrame:
    """Use FP-growth to find all sets of two or more features that meet `min_support` and `min_ads`."""
    baskets = features.groupBy("record_id").agg(collect_set("feature").alias("items"))
    baskets, metrics = materialise_with_metrics(
        baskets.select("items"), n_ads=count("*")
    )
    n_ads = max(metrics["n_ads"], 1)
    min_count = max(min_ads, math.ceil(Fraction(str(min_support)) * n_ads), 1)
    # FP-growth uses ceil(support * rows); subtracting 0.5 keeps that exact despite float rounding.
    support = min((min_count - 0.5) / n_ads, 1.0)
    n_partitions = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fp_growth = FPGrowth(minSupport=support, numPartitions=n_partitions)
    return (
        fp_growth.fit(baskets)
        .freqItemsets.filter((size("items") >= 2) & (col("freq") >= min_count))
        .select(
            array_join(sort_array("items"), "|").alias("bundle"),
            size("items").alias("n_features"),
            col("freq").alias("n_ads"),
            (col("freq") / n_ads).alias("support"),
        )
    )
