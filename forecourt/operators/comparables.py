"""Find each offer's nearest neighbours by mileage within its make, model and year.

Offers in such a group with the same mileage form a mileage group. They all draw their k neighbours
from the same k + 1 candidates, which are at most k mileage groups away. The work per offer is
therefore constant, regardless of group size or the number of ties.

Offers are range-partitioned into even slices by group and mileage, and each slice is searched in
one pass. Only the few cars at the boundaries of a slice are compared across slices.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from forecourt.operators.offers import deduplicate_offers, normalize_offer_names
from forecourt.operators.ordering import SLICE, Ordering
from forecourt.operators.skew import top_n_per_key, join_skewed
from forecourt.operators.taxonomy import MODEL_KEYS
from forecourt.session import materialise

_GROUP_KEYS = [*MODEL_KEYS, "first_reg_year"]
_MILEAGE_GROUP_KEYS = [*_GROUP_KEYS, "mileage"]
_CAR_COLUMNS = ["mileage", "offer_id", "price"]


def find_comparables(
    offers: DataFrame, k: int = 5, block_size: int = 10_000
) -> DataFrame:
    """Summarise each offer's `k` nearest neighbours, breaking ties by the lower offer id."""
    n_slices = int(offers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    valid = (
        normalize_offer_names(offers)
        .filter("price > 0")
        .select(*_GROUP_KEYS, *_CAR_COLUMNS)
        .dropna()
    )
    # Duplicate offers land in the same range partition, so deduplication needs no extra shuffle.
    deduped = deduplicate_offers(
        valid.repartitionByRange(n_slices, *_MILEAGE_GROUP_KEYS, "offer_id"),
        *_MILEAGE_GROUP_KEYS,
        "price",
    )
    cars = materialise(deduped.withColumn(SLICE, spark_partition_id()))
    # Pre-sorting each slice improves shuffle compression and makes the window's sort cheaper.
    search_space = (
        cars.sortWithinPartitions(*_GROUP_KEYS, *_CAR_COLUMNS)
        .withColumn("is_visitor", lit(False))
        .unionByName(
            _find_cross_slice_candidates(cars, k, block_size).withColumn(
                "is_visitor", lit(True)
            )
        )
        .repartitionById(n_slices, SLICE)
    )
    neighbours_sql = "filter(candidates, car -> car.offer_id != offer_id)"
    total_price_sql = "aggregate(nearest, 0D, (total, car) -> total + car.price)"
    return (
        _with_candidates_in_slice(search_space, k)
        .filter("NOT is_visitor")
        .selectExpr("offer_id", f"slice({neighbours_sql}, 1, {k}) AS nearest")
        .selectExpr(
            "offer_id",
            "size(nearest) AS n_comparables",
            "get(nearest, 0).offer_id AS nearest_offer_id",
            "array_max(nearest.gap) AS max_mileage_gap",
            f"try_divide({total_price_sql}, size(nearest)) AS mean_price",
        )
    )


def _with_candidates_in_slice(cars: DataFrame, k: int) -> DataFrame:
    """Add `candidates`: the k + 1 cars in the slice that are nearest to each car's mileage.

    Only the first k + 1 cars of a mileage group are eligible. Among those, candidates are at most
    k rows ahead and 2k rows back, because a lower group's top-ranked car is its furthest row.
    """
    window_sql = f"OVER (PARTITION BY {', '.join(_GROUP_KEYS)}, {SLICE} ORDER BY {', '.join(_CAR_COLUMNS)})"
    eligible_sql = f"IF(lag(mileage, {k + 1}) {window_sql} = mileage, NULL, struct({', '.join(_CAR_COLUMNS)}))"
    lag_exprs = [
        f"lag(eligible, {offset}) IGNORE NULLS {window_sql}"
        for offset in range(1, 2 * k + 1)
    ]
    lead_exprs = [
        f"lead(eligible, {offset}) {window_sql}" for offset in range(1, k + 1)
    ]
    return (
        cars.selectExpr("*", f"{eligible_sql} AS eligible")
        .selectExpr(
            "*", f"array({', '.join(['eligible', *lag_exprs, *lead_exprs])}) AS nearby"
        )
        .selectExpr(
            *cars.columns,
            f"{_nearest_cars_sql('array_compact(nearby)', k + 1)} AS candidates",
        )
    )


def _find_cross_slice_candidates(cars: DataFrame, k: int, block_size: int) -> DataFrame:
    """Return each slice's candidate neighbours from other slices.

    Each is one of the first or last k + 1 cars in its own slice, and a candidate for a boundary
    car of the target slice.
    """
    lowest, highest = (
        top_n_per_key(
            cars,
            [SLICE],
            [*map(direction, _MILEAGE_GROUP_KEYS), "offer_id", "price"],
            k + 1,
        )
        for direction in (asc, desc)
    )
    boundary_cars = materialise(lowest.union(highest).distinct())
    mileage_groups = (
        top_n_per_key(boundary_cars, _MILEAGE_GROUP_KEYS, ["offer_id", "price"], k + 1)
        .groupBy(*_MILEAGE_GROUP_KEYS)
        .agg(collect_list(struct(*_CAR_COLUMNS)).alias("cars"))
    )
    return (
        join_skewed(
            boundary_cars,
            _find_nearest_candidates(mileage_groups, k, block_size),
            _MILEAGE_GROUP_KEYS,
        )
        .select(*_GROUP_KEYS, SLICE, inline("candidates"))
        .select(*boundary_cars.columns)
        .distinct()
        .exceptAll(boundary_cars)
    )


def _find_nearest_candidates(
    mileage_groups: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return the k + 1 nearest cars for each mileage group, ordered by distance.

    Mileage groups are searched in blocks. Those near a boundary are replicated to the adjacent block.
    """
    blocks_sql = (
        f"sequence((rung_no - {k}) DIV {block_size}, (rung_no + {k}) DIV {block_size})"
    )
    neighbour_window = (
        Window.partitionBy(*_GROUP_KEYS, "block").orderBy("rung_no").rowsBetween(-k, k)
    )
    return (
        Ordering(_GROUP_KEYS, ["mileage"])
        .numbered(mileage_groups, "rung_no")
        .withColumn("block", explode(expr(blocks_sql)))
        .withColumn("nearby", collect_list("cars").over(neighbour_window))
        .filter(f"block = rung_no DIV {block_size}")
        .selectExpr(
            *_MILEAGE_GROUP_KEYS,
            f"{_nearest_cars_sql('flatten(nearby)', k + 1)} AS candidates",
        )
    )


def _nearest_cars_sql(cars_sql: str, n: int) -> str:
    """Build SQL that selects the `n` cars in an array with the smallest `gap` to the row's mileage."""
    with_gaps_sql = f"""
        transform({cars_sql}, car -> struct(
            abs(car.mileage - mileage) AS gap,
            car.offer_id AS offer_id, car.price AS price, car.mileage AS mileage
        ))
    """
    return f"slice(sort_array({with_gaps_sql}), 1, {n})"
