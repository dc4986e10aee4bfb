"""Test that the comparables search is exact across partitions and has bounded shuffle volume."""

from random import Random

import pytest

from forecourt.operators.comparables import find_comparables
from forecourt.session import materialise_as_table
from forecourt.sources.tables import read_table
from tests.support import builders as build
from tests.support.compare import assert_rows_equal
from tests.support.shuffles import measure_shuffle_write


def brute_force_comparables(offers: list[dict], k: int) -> list[dict]:
    columns = ("make", "model", "first_reg_year", "mileage", "offer_id", "price")
    rows = [[offer[name] for name in columns] for offer in offers]
    valid_offers = {
        ((make.lower(), model.lower(), year), mileage, offer_id, price)
        for make, model, year, mileage, offer_id, price in (
            row for row in rows if None not in row
        )
        if price > 0
    }
    expected = []
    for group, mileage, offer_id, _ in valid_offers:
        peers = sorted(
            (abs(km - mileage), *rest)
            for key, km, *rest in valid_offers
            if key == group
        )
        nearest = [peer for peer in peers[: k + 1] if peer[1] != offer_id][:k]
        gaps, ids, prices = zip(*nearest) if nearest else ([None], [None], [])
        expected.append(
            {
                "offer_id": offer_id,
                "n_comparables": len(nearest),
                "nearest_offer_id": ids[0],
            }
            | {"max_mileage_gap": gaps[-1]}
            | {"mean_price": sum(prices) / len(prices) if prices else None}
        )
    return expected


@pytest.mark.parametrize("n_offers, k", [(9, 5), (400, 5), (400, 1), (60, 12), (9, 0)])
def test_handles_ties_duplicates_and_nulls_across_partitions(
    spark, folder, like_a_cluster, n_offers, k
):
    rng = Random(n_offers + k)
    # About 40% of offers share one mileage, so the tied rows span several partitions.
    offers = [
        build.offer(
            offer_id,
            model=rng.choice(["One", "ONE", "one", "Two"]),
            mileage=15 if rng.random() < 0.4 else rng.randrange(30),
            price=rng.randrange(1, 1000),
        )
        for offer_id in range(n_offers)
    ]
    offers += offers[::3] + [offers[0] | {"mileage": 31}, build.offer(-1, model="")]
    for column in ("offer_id", "make", "model", "first_reg_year", "mileage", "price"):
        offers.append(build.offer(-2) | {column: None})
    offers.append(build.offer(-3, price=0))
    offers_df = read_table(spark, folder(offers=offers), "offers")
    assert_rows_equal(
        find_comparables(offers_df, k, block_size=4), brute_force_comparables(offers, k)
    )


@pytest.mark.parametrize("mileage", ["pmod(hash(id), 300000)", "IF(id % 2 = 0, 0, id)"])
def test_offers_are_shuffled_about_twice(spark, like_a_cluster, mileage):
    offers_df = spark.range(0, 40_000, 1, 4).selectExpr(
        "id AS offer_id",
        "'Alva' AS make",
        "string(IF(id % 3 > 0, 0, id % 500)) AS model",
        "1990 AS first_reg_year",
        f"bigint({mileage}) AS mileage",
        "1000 + pmod(xxhash64(id), 90000) AS price",
    )
    table = materialise_as_table(offers_df)
    n_shuffled = measure_shuffle_write(
        spark, lambda: find_comparables(table).toArrow(), "Records"
    )
    assert 40_000 <= n_shuffled < 2.1 * 40_000
