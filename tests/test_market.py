"""Test market jobs with no SQL equivalent against reference calculations."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from forecourt.operators.comparables import find_comparables
from forecourt.plain_sql import plain_sql
from forecourt.plans import market
from forecourt.sources.tables import read_table
from tests.support import builders as build
from tests.support.brute_force import Crawl, group_rows
from tests.support.compare import assert_rows_equal, collect_rows


def test_price_index_matches_full_least_squares_fit(spark, sample):
    offers = sample.query("""
        SELECT DISTINCT offer_id, lower(make || '|' || model) AS model, ln(price) AS log_price,
               strftime(make_timestamp(epoch_us(listed_at)), '%Y-%m') AS month
        FROM offers WHERE make IS NOT NULL AND model IS NOT NULL AND price > 0
        """)
    months, month_idx, counts = np.unique(
        [o["month"] for o in offers], return_inverse=True, return_counts=True
    )
    models, model_idx = np.unique([o["model"] for o in offers], return_inverse=True)
    design = np.hstack(
        [np.eye(len(months))[month_idx][:, 1:], np.eye(len(models))[model_idx]]
    )
    effects = np.linalg.solve(
        design.T @ design, design.T @ [offer["log_price"] for offer in offers]
    )
    expected = [
        {
            "month": str(month),
            "n_offers": int(count),
            "price_index": 100 * math.exp(effect),
        }
        for month, count, effect in zip(months, counts, [0, *effects])
    ]
    assert_rows_equal(market.monthly_price_index(spark, sample), expected)


def test_price_index_covers_only_months_connected_by_shared_models(
    spark, folder, like_a_cluster
):
    prices = [
        ("a", 0, 100),
        ("a", 2, 110),
        ("b", 2, 500),
        ("b", 3, 250),
        ("c", 1, 7),
        ("c", 4, 9),
    ]
    offers = [
        build.offer(
            n, model=model, listed_at=build.at(month * 31 * 86_400), price=price
        )
        for n, (model, month, price) in enumerate(prices)
    ]
    expected = {
        "2024-04": 100,
        "2024-05": None,
        "2024-06": 110,
        "2024-07": 55,
        "2024-08": None,
    }
    result = market.monthly_price_index(spark, folder(offers=offers)).drop("n_offers")
    assert_rows_equal(
        result,
        [{"month": month, "price_index": value} for month, value in expected.items()],
    )


def test_comparables_are_found_across_blocks(spark, awkward):
    result = find_comparables(read_table(spark, awkward, "offers"), block_size=4)
    assert_rows_equal(result, awkward.query(plain_sql(market.comparable_offers)))


def test_decile_rank_error_is_within_one_percent(spark, data):
    offers = data.query("""
        SELECT DISTINCT offer_id, lower(make) AS make, price
        FROM offers WHERE make IS NOT NULL AND price > 0
        """)
    result = group_rows(
        collect_rows(market.approx_price_quantiles(spark, data).orderBy("decile")),
        "make",
    )
    assert result.keys() == group_rows(offers, "make").keys()
    for make, group in group_rows(offers, "make").items():
        prices, n = np.array([offer["price"] for offer in group]), len(group)
        assert [(row["decile"], row["n_offers"]) for row in result[make]] == [
            (d, n) for d in range(1, 10)
        ]
        quantiles = [row["price_limit"] for row in result[make]]
        assert quantiles == sorted(quantiles)
        for decile, quantile in enumerate(quantiles, 1):
            assert quantile in prices
            assert (prices < quantile).sum() <= (decile / 10 + 0.01) * n + 1
            assert (prices <= quantile).sum() >= (decile / 10 - 0.01) * n - 1


def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, data):
    offers = data.rows("offers")
    counts = Counter(
        ("seller", str(o["seller_id"])) for o in offers if o["seller_id"] is not None
    )
    counts.update(
        ("model", f"{o['make']}|{o['model']}".lower())
        for o in offers
        if None not in (o["make"], o["model"])
    )
    estimates = {
        (kind, name): n
        for kind, name, n in market.heavy_sellers_and_models(spark, data).collect()
    }
    assert estimates.keys() >= {
        key for key, n in counts.items() if n >= 0.01 * len(offers)
    }
    for key, estimate in estimates.items():
        assert counts[key] >= 0.005 * len(offers)
        assert estimate == pytest.approx(counts[key], abs=0.005 * len(offers))


def test_equipment_bundles_match_apriori_itemsets(spark, data):
    ads = [
        {row["feature"] for row in rows}
        for rows in group_rows(Crawl(data).features(), "record_id").values()
    ]
    expected, frequent = [], [frozenset([feature]) for feature in set().union(*ads)]
    while frequent:
        candidates = {a | b for a, b in combinations(frequent, 2) if len(a ^ b) == 2}
        counts = {bundle: sum(bundle <= ad for ad in ads) for bundle in candidates}
        frequent = [
            bundle for bundle, n in counts.items() if n >= 10 and 20 * n >= len(ads)
        ]
        expected += [
            {"bundle": "|".join(sorted(bundle)), "n_features": len(bundle)}
            | {"n_ads": counts[bundle], "support": counts[bundle] / len(ads)}
            for bundle in frequent
        ]
    assert expected
    assert_rows_equal(market.equipment_bundles(spark, data), expected)


def test_matches_same_vehicle_across_sellers(spark, folder, like_a_cluster):
    def make_listing(record_id, seller_id, mileage, **overrides):
        car = {
            "make_orig": "Alva",
            "model_orig": "One",
            "production_year": "1990-07-01",
            "kw": "100",
        }
        location = {"location_country_code": "DE", "location_zip": "01234"}
        columns = (
            car | location | {"color_exterior": "Red", "price": "30000"} | overrides
        )
        return build.listing(record_id, seller_id=seller_id, mileage=mileage, **columns)

    format_variants = {
        "make_orig": "alva ",
        "production_year": "07/1990",
        "kw": "100.0",
        "location_zip": "1299",
    }
    listings = [
        make_listing("twin 1", "s1", "50000"),
        make_listing("twin 1", "s1", "50000"),
        make_listing("twin 2", "s2", "50,400 km", **format_variants),
        make_listing("other colour", "s3", "50100", color_exterior="Blue"),
        make_listing("twin abroad", "s3", "50100", location_country_code="IT"),
        make_listing("too far", "s3", "51401"),
        make_listing("no seller", None, "51000"),
        *[
            make_listing(f"chain {n}", f"s{n}", str(80_000 + 1000 * n))
            for n in range(3)
        ],
        *[make_listing(f"relisted {n}", "s1", "90000") for n in range(2)],
        *[make_listing(f"no mileage {n}", f"s{n}", "0") for n in range(2)],
    ]
    matches = collect_rows(
        market.cross_seller_vehicle_matching(spark, folder(listings=listings))
    )
    assert sorted(
        (row["record_id"], row["match_id"], row["n_sellers"], row["confidence"])
        for row in matches
    ) == [
        *[(f"chain {n}", "chain 0", 2, "likely") for n in range(2)],
        *[(f"twin {n}", "twin 1", 3, "likely") for n in (1, 2)],
        ("twin abroad", "twin 1", 3, "possible"),
    ]


def test_finds_duplicates_among_many_vehicles_with_same_specification(spark, folder):
    rng = Random(1)
    car = {
        "make_orig": "Alva",
        "model_orig": "One",
        "production_year": "07/2020",
        "kw": "100",
    }
    car |= {"color_exterior": "White", "location_country_code": "DE"}
    listings = []
    for n in range(2000):
        km = rng.randrange(1000, 200_000)
        day = rng.randrange(365)
        zip_prefix = rng.randrange(10, 99)
        price = rng.randrange(30_000, 45_000)
        for suffix in "ab" if n < 150 else "a":
            details = {
                "mileage": km,
                "price": price,
                "location_zip": f"{zip_prefix}123",
            }
            details |= {
                "seller_id": f"{n}{suffix}",
                "date_scraped": build.at(86_400 * day).date(),
            }
            string_fields = {name: str(value) for name, value in details.items()}
            listings.append(build.listing(f"{n}{suffix}", **car, **string_fields))
            km = km + rng.randrange(900)
            day = day + rng.randrange(20)
            price = price + 900
    matches = collect_rows(
        market.cross_seller_vehicle_matching(spark, folder(listings=listings))
    )
    duplicates = [row for row in matches if row["record_id"] != row["match_id"]]
    n_true_positives = sum(
        row["record_id"][:-1] == row["match_id"][:-1] for row in duplicates
    )
    assert n_true_positives >= 0.85 * len(duplicates)
    assert n_true_positives >= 0.9 * 150
    assert max(row["mileage_range"] for row in matches) <= 2000
