"""Tests for the warehouse audit, maintenance and summary jobs."""

import ast
import json
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import explode, lit

from forecourt.functions.legacy_notation import is_json_object, python_repr_to_json
from forecourt.operators.listings import first_loads
from forecourt.plans import warehouse_upkeep as upkeep
from forecourt.schema import RECORD_COLUMNS
from forecourt.sources.outputs import read_current_table
from tests.support import builders as build
from tests.support.brute_force import group_rows, option_entries
from tests.support.compare import assert_rows_equal, collect_rows


def test_column_audit(spark, data):
    rows = data.rows("listings")
    expected = []
    for position, name in enumerate(RECORD_COLUMNS, 1):
        n_filled = sum(row[name] is not None for row in rows)
        counts = {"n_rows": len(rows), "n_filled": n_filled, "is_empty": not n_filled}
        expected.append({"column_name": name, "position": position} | counts)
    assert_rows_equal(upkeep.empty_column_audit(spark, data), expected)


def test_extract_defaults_to_full_table(spark, awkward):
    extract_df = upkeep.warehouse_extract(spark, awkward)
    assert tuple(extract_df.columns) == RECORD_COLUMNS
    assert_rows_equal(extract_df, awkward.rows("listings"))


def test_compaction_is_idempotent(spark, awkward, folder, out):
    first_summary = collect_rows(upkeep.warehouse_compaction(spark, awkward, out))
    original = awkward.rows("listings")
    compacted = collect_rows(read_current_table(spark, f"{out}/compacted"))
    assert all(row in original for row in compacted)
    null_key_rows = [row for row in original if row["record_id"] is None]
    assert_rows_equal(read_current_table(spark, f"{out}/quarantine"), null_key_rows)
    second_summary_df = upkeep.warehouse_compaction(spark, folder(listings=compacted))
    assert_rows_equal(
        second_summary_df, [row | {"n_removed": 0} for row in first_summary]
    )


def test_compaction_is_not_published_on_data_loss(spark, awkward, out, monkeypatch):
    monkeypatch.setattr(
        "forecourt.operators.listings.first_loads", lambda df: first_loads(df).limit(1)
    )
    with pytest.raises(RuntimeError, match="'n_kept': 1,"):
        upkeep.warehouse_compaction(spark, awkward, out)
    with pytest.raises(FileNotFoundError):
        read_current_table(spark, f"{out}/compacted")


def parse_options(options: str | None) -> dict | None:
    try:
        value = ast.literal_eval(options or "")
    except SyntaxError:
        return None
    return value if isinstance(value, dict) else None


def test_options_migration(spark, data, out):
    rows = data.rows("listings")
    expected_entries = {
        (row["record_id"], *entry)
        for row in rows
        for entry in option_entries(parse_options(row["options"]))
        if row["record_id"] is not None
    }
    result_df = upkeep.legacy_options_migration(spark, data, out)
    assert_rows_equal(
        result_df, [dict(zip(result_df.columns, entry)) for entry in expected_entries]
    )

    migrated = collect_rows(read_current_table(spark, f"{out}/migrated"))
    assert Counter(
        repr(json.loads(row["options"] or "null")) for row in migrated
    ) == Counter(repr(parse_options(row["options"])) for row in rows)
    malformed_rows = [
        row
        for row in rows
        if row["options"] is not None and parse_options(row["options"]) is None
    ]
    assert_rows_equal(read_current_table(spark, f"{out}/quarantine"), malformed_rows)


def test_python_repr_to_json_round_trips_random_dicts(spark):
    rng = Random(5)
    fragments = [
        "'",
        '"',
        "\\",
        "x",
        "U",
        "u",
        "0001f600",
        "None",
        ", ",
        "\n",
        "\0",
        "\xa0",
        "é",
        "😀",
        "\U000e0041",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    values = [
        {
            random_text(): [{"id": random_text()}, None, True, False, -1.5],
            "k" + random_text(): random_text(),
        }
        for _ in range(2000)
    ]
    serialized_df = spark.createDataFrame(
        [(repr(value), json.dumps(value)) for value in values], "old string, new string"
    )
    for column in serialized_df.columns:
        converted_df = serialized_df.select(python_repr_to_json(column).alias("json"))
        assert [json.loads(row["json"]) for row in collect_rows(converted_df)] == values
        assert converted_df.filter(~is_json_object("json")).isEmpty()


def test_is_json_object_rejects_malformed_and_non_object_input(spark):
    texts = ["{} x", "{}]", "{},{}", "{}]}", "[]", "null", '"a"', "", '{"a":', None]
    result_df = (
        spark.range(1)
        .select(explode(lit(texts)).alias("text"))
        .select(is_json_object("text"))
    )
    assert [row[0] for row in result_df.collect()] == [False] * len(texts)


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    exact_counts = data.query("""
        SELECT coalesce(make, 'ALL') AS make, coalesce(month, 'ALL') AS month, count(*) AS n_rows,
               count(DISTINCT record_id) AS approx_ads, count(DISTINCT seller_id) AS approx_sellers
        FROM (
            SELECT *, lower(trim(make_orig, ' ')) AS make, date_scraped[:7] AS month
            FROM listings WHERE make_orig IS NOT NULL
        ) AS used
        GROUP BY CUBE (used.make, used.month)
        """)
    result_df = upkeep.approx_distinct_ads(spark, data)
    assert_rows_equal(result_df.select("make", "month", "n_rows"), exact_counts)
    for exact, estimate in group_rows(
        exact_counts + collect_rows(result_df), "make", "month"
    ).values():
        for name in ("approx_ads", "approx_sellers"):
            assert estimate[name] == pytest.approx(exact[name], rel=0.05, abs=2)


def test_key_prefilter_is_compact_and_has_no_false_negatives(spark, data, out):
    known_ids = {row["record_id"] for row in data.rows("listings")} - {None}
    offer_ids = {row["record_id"] for row in data.rows("offers")}
    result_df = upkeep.known_key_prefilter(spark, data, out)
    assert_rows_equal(
        result_df.drop("maybe_known"),
        [{"record_id": ad_id, "is_known": ad_id in known_ids} for ad_id in offer_ids],
    )
    candidate_ids = {
        row["record_id"] for row in collect_rows(result_df) if row["maybe_known"]
    }
    assert candidate_ids >= offer_ids & known_ids
    assert len(candidate_ids - known_ids) <= 0.02 * len(offer_ids - known_ids) + 5
    assert (
        read_current_table(spark, f"{out}/size").first().n_bytes
        <= 4 * len(known_ids) + 1024
    )


def test_review_sample_is_stratified_and_independent_of_data_layout(
    spark, sample, folder, request
):
    ads = sample.query("""
        SELECT lower(trim(make_orig, ' ')) AS make, record_id, min(ad_url) AS ad_url,
               count(*) OVER (PARTITION BY make) AS n_ads
        FROM listings WHERE record_id IS NOT NULL AND make_orig IS NOT NULL GROUP BY 1, 2
        """)
    sampled = collect_rows(upkeep.review_sample(spark, sample))
    assert all(row in ads for row in sampled)
    assert Counter(row["make"] for row in sampled) == {
        ad["make"]: min(20, ad["n_ads"]) for ad in ads
    }
    assert any(
        row not in sampled
        for row in collect_rows(upkeep.review_sample(spark, sample, seed=2))
    )

    request.getfixturevalue("like_a_cluster")
    assert_rows_equal(
        upkeep.review_sample(spark, folder(listings=sample.rows("listings")[::-1])),
        sampled,
    )
    assert_rows_equal(upkeep.review_sample(spark, sample, size=5000), ads)


def test_review_sample_is_not_biased_by_duplicate_rows(spark, folder):
    rows = [
        build.listing(ad_id, make_orig=f"make {n}")
        for n in range(400)
        for ad_id in ["once"] + ["often"] * 9
    ]
    sample_counts = Counter(
        row["record_id"]
        for row in collect_rows(
            upkeep.review_sample(spark, folder(listings=rows), size=1)
        )
    )
    assert 160 <= sample_counts["often"] <= 240
