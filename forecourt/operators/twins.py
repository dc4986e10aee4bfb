"""Entity resolution for ads from different sellers that appear to list the same car.

A match consists of an anchor ad and later ads within tolerance of it. Ads are compared only with
the anchor, never with other members, which prevents transitive chaining of similar cars.

Ads are blocked by specification, mileage and time, and blocks are divided into cells by location,
colour, price and power. Each iteration proposes one anchor per cell, avoiding pairwise comparison
within a cell. Iteration stops when no two unmatched ads from different sellers match.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from forecourt.operators.skew import top_n_per_key, join_skewed
from forecourt.session import empty_table, materialise_as_table

_SPECIFICATION_KEYS = ["make", "model", "registered"]
_CELL_KEYS = ["block", "place", "colour", "price_bin", "kw_bin"]
_MEASURES = ["day", "mileage", "price", "kw"]
_SLOTS_PER_BAND = 20


@dataclass(frozen=True)
class MatchTolerance:
    """Limits on how far an ad may differ from its anchor and on expected chance matches.

    A null price, power or colour never prevents a match. Where more than `chance` unrelated cars
    are expected to match, as in a rental fleet, ads in the same postal area match with lower
    confidence, and other ads get proportionally tighter mileage, time and price tolerances.
    Identical ads match at any density.
    """

    km: int = 1000
    days: int = 30
    price_share: float = 0.1
    kw: int = 3
    chance: float = 0.2


def find_cross_seller_matches(
    ads: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return one row per ad in a cross-seller match, with the anchor's `record_id` as `match_id`.

    Confidence is `likely` if the ad shares the anchor's postal area and similar cars are rare
    there, otherwise `possible`.
    """
    valid_ads = materialise_as_table(
        ads.dropna(subset=[*_SPECIFICATION_KEYS, "seller_id", "first_seen"])
        .filter("mileage > 0")
        .withColumn("ad_no", monotonically_increasing_id())
    )
    assignments = _assign_to_anchors(
        materialise_as_table(_assign_cells(valid_ads, tolerance)), tolerance
    )
    anchors = assignments.groupBy("match_id").agg(
        bool_or("is_likely").alias("is_likely")
    )
    members = assignments.unionByName(
        anchors.selectExpr("*", "match_id AS record_id")
    ).join(_force_shuffle_join(valid_ads), "record_id")
    match_stats = members.groupBy("match_id").agg(
        expr("count(*) AS n_ads"),
        expr("count(DISTINCT seller_id) AS n_sellers"),
        expr("max(mileage) - min(mileage) AS mileage_range"),
        expr("min(price) AS lowest_price"),
    )
    ad_columns = [
        "record_id",
        "match_id",
        "seller_id",
        "make",
        "model",
        "mileage",
        "price",
    ]
    return join_skewed(
        members, _force_shuffle_join(match_stats), ["match_id"]
    ).selectExpr(
        *ad_columns,
        *match_stats.columns[1:],
        "IF(is_likely, 'likely', 'possible') AS confidence",
    )


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to `df` so that neither side of the join is broadcast.

    Every table here grows with the number of ads. Spark's estimates use compressed sizes and
    ignore rows added by `explode`, so it would otherwise collect tables too large for the driver.
    """
    return df.hint("merge")


def _assign_cells(valid_ads: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Assign each ad to a cell by binning every measure, using its tolerance as the bin width.

    `reach` is the factor that scales the tolerances for matches outside the ad's postal area.
    """
    ads = valid_ads.selectExpr(
        *["ad_no", "record_id", "seller_id", "mileage", "price", "kw", "colour"],
        "xxhash64(make, model, trunc(registered, 'month')) AS specification",
        "nullif(country || postal_area, country) AS place",
        "unix_date(first_seen) AS day",
    )
    price_bin = f"floor(try_divide(ln(price), log1p({tolerance.price_share})))"
    binned_ads = ads.join(
        _force_shuffle_join(_estimate_chance_matches(ads, tolerance)), "ad_no"
    ).selectExpr(
        *ads.drop("ad_no").columns,
        f"IF(chance > {tolerance.chance}, {tolerance.chance} / chance, 1) AS reach",
        f"local_chance <= {tolerance.chance} AS is_rare",
        f"mileage DIV {tolerance.km + 1} AS km_bin",
        f"day DIV {tolerance.days + 1} AS day_bin",
        f"coalesce({price_bin}, price) AS price_bin",
        f"kw DIV {tolerance.kw + 1} AS kw_bin",
    )
    return binned_ads.withColumn(
        "block", xxhash64("specification", "km_bin", "day_bin")
    )


def _estimate_chance_matches(ads: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Estimate each ad's chance matches overall (`chance`) and in its area (`local_chance`).

    A `band` is a range of slots that differ only in mileage. A slot's estimate is the mean count
    of the other slots in its band, and each ad takes the minimum over several offset grids. This
    needs up to 16 rows per ad, so they carry the compact `ad_no` instead of `record_id`.
    """
    km_slot = f"(mileage + km_grid * {tolerance.km}) DIV {2 * tolerance.km}"
    day_slot = f"(day + day_grid * {tolerance.days}) DIV {2 * tolerance.days}"
    band = f"""
        xxhash64(
            specification, IF(is_local, place, ''), IF(by_colour, colour, ''),
            day_grid, {day_slot}, km_grid, {km_slot} DIV {_SLOTS_PER_BAND}
        )
    """
    ad_slots = (
        ads.withColumn("is_local", explode(lit([True, False])))
        .filter("NOT is_local OR place IS NOT NULL")
        .withColumn("by_colour", explode(lit([True, False])))
        .filter("NOT by_colour OR colour IS NOT NULL")
        .withColumn("km_grid", explode(lit([0, 1])))
        .withColumn("day_grid", explode(lit([0, 1])))
        .selectExpr(f"{band} AS band", f"{km_slot} AS slot", "is_local", "ad_no")
    )
    expected_matches = (
        f"(sum(count) OVER (PARTITION BY band) - count) / {_SLOTS_PER_BAND - 1}"
    )
    slot_stats = (
        ad_slots.groupBy("band", "slot")
        .count()
        .withColumn("chance", expr(expected_matches))
    )
    return (
        join_skewed(ad_slots, _force_shuffle_join(slot_stats), ["band", "slot"])
        .groupBy("ad_no")
        .agg(
            expr("min(chance) FILTER (WHERE NOT is_local) AS chance"),
            expr("min(chance) FILTER (WHERE is_local) AS local_chance"),
        )
    )


def _assign_to_anchors(binned_ads: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    """Return `record_id`, `match_id` and `is_likely` for each ad assigned to an anchor.

    Every iteration forms a match or rejects a proposed anchor, so the loop terminates. An ad
    rejected as an anchor can still be assigned to another anchor.
    """
    template = binned_ads.selectExpr(
        "record_id", "record_id AS match_id", "is_rare AS is_likely"
    )
    results = [empty_table(binned_ads.sparkSession, template.schema)]
    unmatched = binned_ads
    candidates = materialise_as_table(
        _find_candidate_anchors(binned_ads, unmatched, tolerance)
    )
    while not candidates.isEmpty():
        proposed_anchors = top_n_per_key(candidates, _CELL_KEYS, ["day", "record_id"])
        links = materialise_as_table(_links(unmatched, proposed_anchors, tolerance))
        assignments = materialise_as_table(_resolve_matches(links))
        results.append(assignments)
        matched_ids = assignments.selectExpr(
            "explode(array(record_id, match_id)) AS record_id"
        )
        viable_ids = links.filter("is_rival").selectExpr("match_id AS record_id")
        rejected_ids = proposed_anchors.select("record_id").join(
            _force_shuffle_join(viable_ids), "record_id", "anti"
        )
        remaining = candidates.join(
            _force_shuffle_join(matched_ids.union(rejected_ids)), "record_id", "anti"
        )
        in_range = unmatched.join(
            _force_shuffle_join(candidates.select(_explode_neighbour_blocks(0, 1))),
            "block",
            "semi",
        )
        unmatched = materialise_as_table(
            in_range.join(_force_shuffle_join(matched_ids), "record_id", "anti")
        )
        candidates = materialise_as_table(
            _find_candidate_anchors(remaining, unmatched, tolerance)
        )
    return materialise_as_table(reduce(DataFrame.unionByName, results))


def _explode_neighbour_blocks(*day_offsets: int) -> Column:
    """Explode to one row per `block` at the given `day_bin` offsets and within one mileage bin."""
    blocks = [
        xxhash64(
            "specification", col("km_bin") + km_offset, col("day_bin") + day_offset
        )
        for km_offset in (-1, 0, 1)
        for day_offset in day_offsets
    ]
    return explode(array(*blocks)).alias("block")


def _is_within_tolerance(
    tolerance: MatchTolerance, day: str, mileage: str, price: str, kw: str
) -> Column:
    """Check that an `ad` with these measures comes after the `anchor` and is within tolerance."""
    scale = "IF(ad.place = anchor.place, 1, least(ad.reach, anchor.reach))"
    return expr(f"""
        abs({mileage} - anchor.mileage) <= {tolerance.km} * {scale}
        AND {day} - anchor.day <= {tolerance.days} * {scale}
        AND (ad.day > anchor.day OR ad.day = anchor.day AND ad.record_id > anchor.record_id)
        AND (abs({price} - anchor.price) <= {tolerance.price_share} * anchor.price * {scale})
            IS NOT FALSE
        AND (abs({kw} - anchor.kw) <= {tolerance.kw}) IS NOT FALSE
        AND (ad.colour = anchor.colour) IS NOT FALSE
    """)


def _find_candidate_anchors(
    candidates: DataFrame, unmatched: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Keep the `candidates` that may match a later `unmatched` ad from another seller.

    Each cell is treated as a single ad with the closest values in its min/max ranges. This admits
    a few false positives, but prunes a single seller's inventory in one step, however large it is.
    """
    range_columns = [*_MEASURES, "seller_id"]
    cell_bounds = unmatched.groupBy(
        *_CELL_KEYS, "specification", "km_bin", "day_bin"
    ).agg(
        *[F.min(name).alias(f"min_{name}") for name in range_columns],
        *[F.max(name).alias(name) for name in [*range_columns, "record_id", "reach"]],
    )
    neighbour_cells = cell_bounds.drop("block").select(
        "*", _explode_neighbour_blocks(-1, 0)
    )
    closest_values = [
        f"greatest(ad.min_{name}, least(ad.{name}, anchor.{name}))"
        for name in _MEASURES
    ]
    has_other_seller = expr("""
        ad.block = anchor.block
        AND (ad.min_seller_id != anchor.seller_id OR ad.seller_id != anchor.seller_id)
    """)
    may_match = has_other_seller & _is_within_tolerance(tolerance, *closest_values)
    return candidates.alias("anchor").join(
        _force_shuffle_join(neighbour_cells).alias("ad"), may_match, "semi"
    )


def _links(
    unmatched: DataFrame, proposed_anchors: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Pair each ad with every proposed anchor it matches; `is_rival` flags cross-seller pairs."""
    ads = unmatched.select("block", struct("*").alias("ad"))
    anchors = proposed_anchors.select(
        struct(*proposed_anchors.columns).alias("anchor"),
        _explode_neighbour_blocks(0, 1),
    )
    return (
        join_skewed(ads, _force_shuffle_join(anchors), ["block"])
        .filter(_is_within_tolerance(tolerance, *[f"ad.{name}" for name in _MEASURES]))
        .selectExpr(
            "ad.record_id",
            "anchor.record_id AS match_id",
            "anchor.day",
            "ad.seller_id != anchor.seller_id AS is_rival",
            "(ad.place = anchor.place) IS TRUE AS is_local",
            "(ad.place = anchor.place AND ad.is_rare AND anchor.is_rare) IS TRUE AS is_likely",
        )
    )


def _resolve_matches(links: DataFrame) -> DataFrame:
    """Assign each ad to its best anchor, using only anchors assigned an ad from another seller."""
    cross_seller_groups = links.filter("is_rival").groupBy("match_id")
    viable_anchors = cross_seller_groups.agg(
        bool_or("is_local").alias("has_local_rival")
    )
    links = join_skewed(links, _force_shuffle_join(viable_anchors), ["match_id"])
    # Ads rank anchors consistently, so at least one anchor keeps an ad from another seller.
    sort_key = """struct(
        NOT (is_local AND has_local_rival) AS is_remote, day, match_id, is_rival, is_likely
    )"""
    # An ad that could still be assigned to another anchor cannot be an anchor in this iteration.
    eligible_links = links.join(
        _force_shuffle_join(links.selectExpr("record_id AS match_id")),
        "match_id",
        "anti",
    )
    eligible_links = materialise_as_table(eligible_links)

    def select_best_anchors(candidate_links: DataFrame) -> DataFrame:
        best_links = candidate_links.groupBy("record_id").agg(
            expr(f"min({sort_key}) AS best")
        )
        return best_links.select("record_id", "best.*")

    confirmed_anchors = (
        select_best_anchors(eligible_links)
        .filter("is_rival")
        .select("match_id")
        .distinct()
    )
    assignments = select_best_anchors(
        join_skewed(
            eligible_links, _force_shuffle_join(confirmed_anchors), ["match_id"]
        )
    )
    return assignments.select("record_id", "match_id", "is_likely")
