"""Tests for cross-seller duplicate detection among many similar cars. All ads are synthetic."""

from datetime import date, timedelta
from itertools import combinations
from random import Random

from forecourt.operators.twins import find_cross_seller_matches
from tests.support.compare import collect_rows
from tests.support.shuffles import collect_plan_nodes

ADS_SCHEMA = """
    record_id string, seller_id string, make string, model string, registered date, price bigint,
    mileage bigint, kw bigint, colour string, country string, postal_area string, first_seen date
"""


def ad(record_id, mileage, day=0, price=30_000, area=10, **overrides):
    car = {"make": "alva", "model": "one", "registered": date(2020, 7, 1), "kw": 100}
    car |= {"colour": "white", "mileage": mileage, "price": price}
    offer = {"record_id": record_id, "seller_id": record_id, "country": "DE"}
    offer |= {"postal_area": str(area), "first_seen": date(2024, 4, 1) + timedelta(day)}
    return car | offer | overrides


def generate_ads_with_duplicates(n_cars, n_twins):
    rng, ads = Random(1), []
    for n in range(n_cars):
        mileage = rng.randrange(1000, 200_000)
        day = rng.randrange(365)
        area = rng.randrange(10, 99)
        price = rng.randrange(30_000, 45_000)
        for suffix in "ab" if n < n_twins else "a":
            ads.append(ad(f"{n}{suffix}", mileage, day, price, area))
            mileage = mileage + rng.randrange(900)
            day = day + rng.randrange(20)
            price = price + 900
    return ads


def get_matches_by_id(spark, ads):
    rows = collect_rows(
        find_cross_seller_matches(spark.createDataFrame(ads, ADS_SCHEMA))
    )
    matches_by_id = {row["record_id"]: row for row in rows}
    assert len(matches_by_id) == len(rows)
    return matches_by_id


def in_same_match(matches, left_id, right_id):
    return (
        left_id in matches
        and right_id in matches
        and matches[left_id]["match_id"] == matches[right_id]["match_id"]
    )


def test_finds_duplicates_among_20000_cars_with_same_specification(spark):
    matches = get_matches_by_id(
        spark, generate_ads_with_duplicates(20_000, n_twins=150)
    )
    assert (
        sum(in_same_match(matches, f"{n}a", f"{n}b") for n in range(150)) >= 0.9 * 150
    )


def test_fleet_ads_lower_confidence_without_suppressing_matches(spark):
    fleet_ads = [ad(f"fleet {n}", 1500 * n, price=60_000) for n in range(1, 80)]
    duplicate_ads = [ad("near 1", 50_000), ad("near 2", 50_900, day=20, price=32_000)]
    duplicate_ads += [ad("far 1", 70_000), ad("far 2", 70_000, area=80)]
    matches = get_matches_by_id(
        spark,
        [
            *duplicate_ads,
            *(car | {"first_seen": date(2024, 4, 2)} for car in fleet_ads),
        ],
    )
    assert {
        record_id: (row["match_id"], row["confidence"])
        for record_id, row in matches.items()
    } == {
        f"{case} {n}": (f"{case} 1", "possible")
        for case in ("near", "far")
        for n in (1, 2)
    }


def test_matching_does_not_broadcast_ads(spark):
    ads = [ad("first", 50_000), ad("twin", 50_100, day=1), ad("other", 90_000)]
    matches = {}
    plan_nodes = collect_plan_nodes(
        spark, lambda: matches.update(get_matches_by_id(spark, ads))
    )
    assert matches.keys() == {"first", "twin"} and in_same_match(
        matches, "first", "twin"
    )
    assert "Exchange" in plan_nodes and "BroadcastExchange" not in plan_nodes


def test_earlier_ads_do_not_suppress_later_matches(spark, like_a_cluster):
    earlier_ads_by_case = {
        "price": [
            ad("dearer", 50_000, price=60_000),
            ad("a little cheaper", 50_000, price=27_000),
        ],
        "power": [ad("stronger", 50_000, kw=104)],
        "chain": [ad("chain 1", 48_000), ad("chain 2", 49_000)],
        "seller": [ad("own stock", 49_000, seller_id="seller 1")],
    }
    ads = [
        car | {"model": case}
        for case, earlier_ads in earlier_ads_by_case.items()
        for car in [
            *earlier_ads,
            ad(f"{case} a", 50_000, day=1, seller_id="seller 1"),
            ad(f"{case} b", 50_100, day=2),
        ]
    ]
    expected = {
        f"{case} {suffix}": f"{case} a"
        for case in earlier_ads_by_case
        for suffix in "ab"
    }
    expected |= {"chain 1": "chain 1", "chain 2": "chain 1"}
    assert {
        record_id: row["match_id"]
        for record_id, row in get_matches_by_id(spark, ads).items()
    } == expected


def test_members_match_their_anchor_and_no_matching_pair_remains(spark):
    def is_match(anchor, candidate):
        tolerances = {"mileage": 1000, "kw": 3, "price": (anchor["price"] or 0) / 10}
        non_null_cols = [
            column
            for column in tolerances
            if None not in (anchor[column], candidate[column])
        ]
        return (
            all(
                abs(anchor[column] - candidate[column]) <= tolerances[column]
                for column in non_null_cols
            )
            and 0 <= (candidate["first_seen"] - anchor["first_seen"]).days <= 30
            and len({anchor["colour"], candidate["colour"]} - {None}) <= 1
        )

    rng, ads = Random(2), {}
    for record_id in map(str, range(300)):
        attributes = {
            "price": rng.choice([None, *range(25_000, 40_000, 1500)]),
            "kw": rng.choice([None, 98, 100, 103, 104]),
            "colour": rng.choice([None, "white", "red"]),
            "seller_id": rng.choice("aaaabc"),
        }
        ads[record_id] = ad(
            record_id, rng.randrange(1000, 21_000, 100), rng.randrange(90), **attributes
        )
    matches = get_matches_by_id(spark, list(ads.values()))
    for record_id, row in matches.items():
        assert is_match(ads[row["match_id"]], ads[record_id])
        assert (
            in_same_match(matches, record_id, row["match_id"]) and row["n_sellers"] > 1
        )
    unmatched_ads = [
        ads[record_id] for record_id in sorted(ads.keys() - matches.keys())
    ]
    unmatched_ads.sort(key=lambda car: car["first_seen"])
    cross_seller_pairs = [
        (a, b)
        for a, b in combinations(unmatched_ads, 2)
        if a["seller_id"] != b["seller_id"]
    ]
    assert cross_seller_pairs and not any(
        is_match(*pair) for pair in cross_seller_pairs
    )
