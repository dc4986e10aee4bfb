"""Test planning jobs with no SQL equivalent, plus the limits and reports of the others."""

import csv
import io
import math
import re
from collections import Counter

import pytest

from forecourt.plain_sql import plain_sql
from forecourt.plans import crawl_planning as planning
from forecourt.schema import OVERFLOW_COLUMNS
from forecourt.settings import Sheet, SiteConfig
from forecourt.sources.outputs import (
    current_version_path,
    read_current_csv,
    read_current_table,
)
from tests.support import builders as build
from tests.support.brute_force import Crawl, group_rows
from tests.support.compare import assert_rows_equal, collect_rows

OVERFLOW_SCHEMA = "make string, model string, year int, body_type string, gear string"


def test_search_plan_and_overflow_report(spark, data, out):
    leaves = Crawl(data).leaves()
    assert {leaf["level"] for leaf in leaves} == {0, 1, 2, 3}
    assert_rows_equal(planning.search_plan(spark, data, out), leaves)
    assert_rows_equal(
        read_current_csv(spark, f"{out}/overflow", OVERFLOW_SCHEMA),
        [
            leaf | {"make": leaf["make_slug"], "model": leaf["model_slug"]}
            for leaf in leaves
            if leaf["overflow"]
        ],
    )


def test_year_and_row_range_are_configurable(spark, folder):
    crawl = folder(
        taxonomy=build.sheet(("A", "x", "All"), ("B", "y", "All"), ("C", "z", "All"))
    )
    plan = planning.crawl_plan(
        spark, crawl, Sheet(current_year=2030, first_row=2, last_row=2)
    )
    assert_rows_equal(plan.select("make", "year_to"), [{"make": "b", "year_to": 2030}])


def test_overflow_replay_aggregates_valid_rows_and_quarantines_invalid(
    spark, data, out
):
    valid_rows, n_invalid = [], 0
    for file in data.rows("overflow_files"):
        for fields in list(
            filter(None, csv.reader(io.StringIO(file["csv_text"], newline="")))
        )[1:]:
            if len(fields) == 5 and all(fields) and re.fullmatch("[0-9]{4}", fields[2]):
                valid_rows.append(file | dict(zip(OVERFLOW_COLUMNS, fields)))
            else:
                n_invalid += 1
    expected = [
        reports[0]
        | {
            "year": int(year),
            "url": build.make_search_url(make, model, None, year, body_type, gear),
        }
        | {"n_files": len({report["file_id"] for report in reports})}
        | {"last_reported": max(report["written_at"] for report in reports)}
        for (make, model, year, body_type, gear), reports in group_rows(
            valid_rows, *OVERFLOW_COLUMNS
        ).items()
    ]
    assert_rows_equal(planning.overflow_replay(spark, data, out), expected)
    assert read_current_table(spark, f"{out}/quarantine").count() == n_invalid


def test_adaptive_split_at_threshold_boundaries(spark, folder, out):
    offer_counts = {"at limit": 3, "one more": 4, "at skip": 6, "skipped": 7}
    names = [name for name, count in offer_counts.items() for _ in range(count)]
    crawl = folder(
        taxonomy=build.sheet(*[("Alva", name, "All") for name in offer_counts]),
        offers=[build.offer(n, model=name) for n, name in enumerate(names)],
    )
    site = SiteConfig(hit_limit=3, skip_above=6)
    leaves = collect_rows(planning.adaptive_split(spark, crawl, out, site))
    assert {leaf["model"]: (leaf["level"], leaf["overflow"]) for leaf in leaves} == {
        "at limit": (0, False),
        "one more": (3, True),
        "at skip": (3, True),
    }
    report = read_current_csv(spark, f"{out}/overflow", OVERFLOW_SCHEMA)
    assert sorted(row["model"] for row in collect_rows(report)) == [
        "at-skip",
        "one-more",
    ]
    gaps = collect_rows(planning.split_coverage_gaps(spark, crawl, site))
    assert {
        gap["model"]: (gap["n_skipped"], gap["lost_overflow"], gap["n_reachable"])
        for gap in gaps
    } == {
        "at limit": (0, 0, 3),
        "one more": (0, 1, 3),
        "at skip": (0, 3, 3),
        "skipped": (7, 0, 0),
    }


def test_shards_are_balanced_and_written_to_separate_work_lists(spark, data, out):
    result = planning.balanced_crawl_shards(spark, data, out)
    leaves = data.query(plain_sql(planning.adaptive_split))
    expected = [
        leaf | {"n_pages": min(20, math.ceil(leaf["n_offers"] / 20))} for leaf in leaves
    ]
    assert_rows_equal(result.drop("shard"), expected)

    pages_per_shard = Counter()
    for row in collect_rows(result):
        pages_per_shard[row["shard"]] += row["n_pages"]
    assert set(pages_per_shard) <= set(range(1, 17))
    assert max(pages_per_shard.values()) <= pages_per_shard.total() / 16 + 20
    work_lists = spark.read.option("header", True).csv(
        current_version_path(spark, f"{out}/work_lists")
    )
    assert_rows_equal(work_lists.select("url", "shard"), collect_rows(result))


def test_shards_do_not_depend_on_partitioning(spark, sample, request):
    baseline = collect_rows(planning.balanced_crawl_shards(spark, sample))
    request.getfixturevalue("like_a_cluster")
    assert_rows_equal(planning.balanced_crawl_shards(spark, sample), baseline)


def test_price_band_limits_are_configurable(spark, folder):
    crawl = folder(
        offers=[
            build.offer(n, price=price)
            for n, price in enumerate([399, 400, 1899, 1900])
        ]
    )
    bands = planning.price_bands(
        spark, crawl, first_step=200, first_limit=400, last_limit=1900
    )
    assert sorted(row[:3] for row in bands.collect()) == [
        (0, 199, 0),
        (200, 399, 1),
        (400, 1399, 1),
        (1400, 1899, 1),
        (1900, None, 1),
    ]
    with pytest.raises(ValueError, match="no multiple"):
        planning.price_bands(spark, crawl, first_step=300, first_limit=400)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_model_name_suggestions_match_brute_force(spark, data):
    taxonomy_models = data.query(
        "SELECT DISTINCT lower(make_name) AS make, lower(model_name) AS model FROM taxonomy"
    )
    expected = []
    for gap in data.query(plain_sql(planning.taxonomy_gaps)):
        if gap["gap"] == "not_in_taxonomy":
            candidates = [
                row["model"]
                for row in taxonomy_models
                if row["make"] == gap["make"] and row["model"] is not None
            ]
            scored = [(edit_distance(gap["model"], name), name) for name in candidates]
            distance, name = min(
                (pair for pair in scored if pair[0] <= 2), default=(None, None)
            )
            expected.append(gap | {"suggestion": name, "distance": distance})
    assert any(row["suggestion"] for row in expected)
    assert_rows_equal(planning.model_name_suggestions(spark, data), expected)
