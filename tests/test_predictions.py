"""Tests that the models outperform their baselines on holdout data without data leakage."""

import math
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from forecourt.plans import predictions
from forecourt.sources.outputs import read_current_table
from tests.support import builders as build
from tests.support.compare import assert_rows_equal, collect_rows

MARCH = datetime(2024, 3, 1, tzinfo=UTC)


def distinct_offers(dataset) -> list[dict]:
    return list({offer["offer_id"]: offer for offer in dataset.rows("offers")}.values())


def test_price_estimates_halve_median_baseline_error(spark, sample, out):
    offers = distinct_offers(sample)
    result_df = predictions.price_estimate(spark, sample, out)
    assert_rows_equal(
        result_df.drop("estimate"),
        [offer for offer in offers if offer["listed_at"] >= MARCH],
    )

    median_price = np.median(
        [o["price"] for o in offers if o["listed_at"] < MARCH and o["price"]]
    )
    priced_rows = [row for row in collect_rows(result_df) if row["price"]]
    model_error = np.mean(
        [abs(math.log(row["estimate"] / row["price"])) for row in priced_rows]
    )
    baseline_error = np.mean(
        [abs(math.log(median_price / row["price"])) for row in priced_rows]
    )
    assert model_error <= baseline_error / 2
    assert tuple(read_current_table(spark, f"{out}/errors").first()) == pytest.approx(
        (model_error, baseline_error), rel=0.01
    )


def test_price_estimates_are_finite_and_ignore_holdout_prices(spark, awkward, folder):
    estimates = collect_rows(predictions.price_estimate(spark, awkward))
    assert all(0 < row["estimate"] < math.inf for row in estimates)
    repriced = [
        o | {"price": 1} if o["listed_at"] >= MARCH else o
        for o in awkward.rows("offers")
    ]
    assert_rows_equal(
        predictions.price_estimate(spark, folder(offers=repriced)).drop("price"),
        estimates,
    )


@pytest.mark.parametrize(
    ("earlier_price", "estimate"), [(None, None), (30_000, 30_000)]
)
def test_price_estimates_with_minimal_training_data(
    spark, folder, earlier_price, estimate
):
    offers = [
        build.offer(1, price=earlier_price),
        {"offer_id": 2, "record_id": "ad2", "listed_at": MARCH},
    ]
    result_df = predictions.price_estimate(spark, folder(offers=offers))
    assert_rows_equal(result_df, [{"offer_id": 2, "price": None, "estimate": estimate}])


def split_ads(dataset) -> tuple[list[dict], list[dict]]:
    ads = dataset.query("""
        SELECT record_id, min(bodystyle) AS bodystyle,
               min(bodystyle) IS NOT NULL AND min(date_scraped) < '2024-01-01' AS is_example
        FROM listings WHERE record_id IS NOT NULL GROUP BY record_id
        """)
    return [ad for ad in ads if ad["is_example"]], [
        ad for ad in ads if not ad["is_example"]
    ]


def test_bodystyle_prediction_outperforms_majority_class_baseline(spark, sample, out):
    training_ads, holdout_ads = split_ads(sample)
    result_df = predictions.bodystyle_prediction(spark, sample, out)
    assert_rows_equal(result_df.drop("predicted"), holdout_ads)

    class_counts = Counter(ad["bodystyle"] for ad in training_ads)
    rows = collect_rows(result_df)
    assert {row["predicted"] for row in rows} <= set(class_counts)
    labelled_rows = [row for row in rows if row["bodystyle"] is not None]
    accuracy = np.mean([row["predicted"] == row["bodystyle"] for row in labelled_rows])
    baseline = np.mean(
        [
            row["bodystyle"] == max(class_counts, key=class_counts.get)
            for row in labelled_rows
        ]
    )
    assert accuracy >= baseline + 0.25
    assert tuple(read_current_table(spark, f"{out}/accuracy").first()) == pytest.approx(
        (accuracy, baseline)
    )


def test_bodystyle_prediction_handles_null_and_unseen_text(spark, folder):
    examples = [("Cabrio", "Open"), ("Estate", "Wagon"), ("Estate GT", "Wagon")]
    training_ads = [
        build.listing(
            f"old{n}",
            date_scraped="2023-05-01",
            ad_title=title,
            bodystyle=style,
            make_orig="Alva",
        )
        for n, (title, style) in enumerate(examples)
    ]
    holdout_ads = [
        build.listing("upper case", ad_title="CABRIO", bodystyle="Never learned"),
        build.listing("unseen", ad_title="Hearse", make_orig="Zed"),
        build.listing("blank"),
    ]
    result_df = predictions.bodystyle_prediction(
        spark, folder(listings=training_ads + holdout_ads)
    )
    predicted = {row["record_id"]: row["predicted"] for row in collect_rows(result_df)}
    assert predicted == {"upper case": "Open", "unseen": "Wagon", "blank": "Wagon"}
    untrained_df = predictions.bodystyle_prediction(spark, folder(listings=holdout_ads))
    assert [row["predicted"] for row in collect_rows(untrained_df)] == [None] * 3


def test_segments_are_compact(spark, sample, out):
    feature_cols = ("price", "first_reg_year", "mileage", "kw")
    offers = [
        o
        for o in distinct_offers(sample)
        if o["price"] and None not in map(o.get, feature_cols)
    ]
    segment_by_offer = dict(predictions.market_segments(spark, sample, out).collect())
    assert segment_by_offer.keys() == {offer["offer_id"] for offer in offers}

    segments = np.array([segment_by_offer[offer["offer_id"]] for offer in offers])
    features = np.array(
        [
            [math.log(offer["price"]), *map(offer.get, feature_cols[1:])]
            for offer in offers
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(8))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(8)]
    )
    nearest_segments = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segments == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()
    centroids_df = read_current_table(spark, f"{out}/centres")
    assert dict(centroids_df.select("segment", "n_offers").collect()) == Counter(
        segment_by_offer.values()
    )


def test_identical_offers_form_one_segment(spark, folder):
    result_df = predictions.market_segments(
        spark, folder(offers=[build.offer(n) for n in range(3)])
    )
    assert_rows_equal(result_df, [{"offer_id": n, "segment": 0} for n in range(3)])


def test_forecast_counts_offers_in_previous_and_forecast_periods(spark, data):
    expected = data.query("""
        SELECT make, model, count(*) FILTER (day >= -28 AND day < 0) AS n_previous,
               count(*) FILTER (day >= 0 AND day < 28) AS n_actual
        FROM (
            SELECT DISTINCT offer_id, lower(make) AS make, lower(model) AS model,
                   (epoch(listed_at) - epoch(DATE '2024-04-01')) / 86400 AS day
            FROM offers WHERE make IS NOT NULL AND model IS NOT NULL
        )
        GROUP BY make, model HAVING min(day) < 0
        """)
    assert_rows_equal(
        predictions.new_offer_forecast(spark, data).drop("forecast"), expected
    )


def test_forecast_is_no_worse_than_naive_baseline_without_leakage(
    spark, sample, folder
):
    rows = collect_rows(predictions.new_offer_forecast(spark, sample))
    assert all(0 <= row["forecast"] < math.inf for row in rows)
    model_error, baseline_error = (
        sum(abs(row[prediction_col] - row["n_actual"]) for row in rows)
        for prediction_col in ("forecast", "n_previous")
    )
    assert model_error <= baseline_error
    training_dataset = folder(
        offers=[
            offer
            for offer in sample.rows("offers")
            if offer["listed_at"] < build.START_TIME
        ]
    )
    assert_rows_equal(
        predictions.new_offer_forecast(spark, training_dataset).drop("n_actual"), rows
    )


def test_injected_errors_are_flagged_as_suspicious(spark, sample, folder):
    listings = sample.rows("listings")
    (make, model), _ = Counter(
        (row["make_orig"], row["model_orig"]) for row in listings
    ).most_common(1)[0]
    base_listing = next(
        row
        for row in listings
        if (row["make_orig"], row["model_orig"]) == (make, model)
    )
    # Synthetic extraction errors, one per anomaly signal.
    errors = {
        "price": {"price": "12"},
        "mileage": {"mileage": "99000000"},
        "year": {"production_year": "01/1090"},
        "power": {"kw": "9000"},
    }
    anomalies = [
        base_listing | error | {"record_id": signal, "seller_id": "new"}
        for signal, error in errors.items()
    ]
    scored_rows = collect_rows(
        predictions.suspicious_listing_scores(
            spark, folder(listings=[*listings, *anomalies, build.listing("blank")])
        )
    )

    scores_by_id = {row["record_id"]: row for row in scored_rows}
    assert len(scored_rows) == len({row["record_id"] for row in listings} - {None}) + 5
    for signal in errors:
        assert scores_by_id[signal]["is_suspicious"]
        assert scores_by_id[signal]["main_signal"] == signal
        assert scores_by_id[signal]["seller_odd_share"] == 0.75
    assert scores_by_id["blank"]["score"] == 0
    assert (
        np.mean(
            [row["is_suspicious"] for row in scored_rows if not row["n_unreadable"]]
        )
        < 0.03
    )


def test_multivariate_anomalies_are_flagged_without_false_positives(spark, folder):
    rng = np.random.default_rng(1)

    def make_ad(record_id, year, price_factor=1.0, **overrides):
        price = 100_000 * 0.9 ** (2024 - year) * price_factor * rng.lognormal(0, 0.08)
        mileage = (2025 - year) * rng.integers(7000, 16_000)
        car = {
            "make_orig": "Alva",
            "model_orig": "One",
            "kw": "100",
            "seller_id": record_id,
        }
        car |= {
            "production_year": f"01/{year}",
            "price": f"{price:.0f}",
            "mileage": str(mileage),
        }
        return build.listing(record_id, **(car | overrides))

    normal_ads = [make_ad(f"honest {n}", 1995 + n % 30) for n in range(600)]
    anomalies_by_signal = {
        "price": [make_ad("cheap", 2024, price="15000")],
        "mileage": [make_ad("wound back", 1996, mileage="900")],
        "unreadable": [make_ad("garbled", 2010, price="<span>", mileage="n/a")],
    }
    scam_ads = [
        make_ad(f"scam {n}", 2010 + n, 0.6, seller_id="too cheap") for n in range(10)
    ]
    listings = (
        normal_ads
        + scam_ads
        + [row for rows in anomalies_by_signal.values() for row in rows]
    )
    scored_rows = collect_rows(
        predictions.suspicious_listing_scores(spark, folder(listings=listings))
    )
    assert {row["record_id"] for row in scored_rows if not row["is_suspicious"]} == {
        row["record_id"] for row in normal_ads
    }
    signal_by_id = {row["record_id"]: row["main_signal"] for row in scored_rows}
    assert [
        signal_by_id[row["record_id"]] for (row,) in anomalies_by_signal.values()
    ] == list(anomalies_by_signal)
