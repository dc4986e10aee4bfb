"""Test that all loads and downstream jobs use the same warehouse."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from forecourt.plans import staging
from forecourt.plans import warehouse_upkeep as upkeep
from forecourt.plans.load_cycle import warehouse_load_cycle
from forecourt.schema import RECORD_COLUMNS
from forecourt.sources.outputs import read_current_table
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.detail_ingest import stream_detail_ingest
from tests.support import builders as build
from tests.support.brute_force import Crawl, group_rows
from tests.support.compare import assert_rows_equal, collect_rows


def test_jobs_read_appended_and_updated_rows(spark, folder, out):
    earlier_fetch, later_fetch = build.fetch_log(
        *[
            build.fetch(url, build.detail_page({"id": "streamed"}))
            for url in ("early", "late")
        ]
    )
    data = folder(
        listings=[build.listing("old")],
        staged_files=[
            {"file_id": 1, "written_at": build.at(0), "csv_text": "record_id\nfiled"}
        ],
        staged_records=[
            {"row_id": 1, "scraped_at": build.at(0), "record_id": "typed", "kw": 99.0}
        ],
        detail_pages=[later_fetch],
    )
    target = f"{data}/listings.parquet"
    staging.csv_load_only_new(spark, data, target=target)
    staging.staged_record_load(spark, data, target=target)
    stream_detail_ingest(spark, data, out, target=target)
    data.deliver("detail_pages", [earlier_fetch])
    stream_detail_ingest(spark, data, out, target=target)

    stored = {
        row["record_id"]: row
        for row in collect_rows(upkeep.warehouse_extract(spark, data))
    }
    assert stored.keys() == {"old", "filed", "typed", "streamed"}
    assert (stored["streamed"]["ad_url"], stored["typed"]["kw"]) == ("early", "99")
    assert upkeep.empty_column_audit(spark, data).first()["n_rows"] == 4
    assert upkeep.typed_listings(spark, data).count() == 4
    assert upkeep.warehouse_compaction(spark, data).count() == 4


def test_reading_missing_warehouse_raises(spark, out):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        upkeep.warehouse_extract(spark, out)


def test_load_cycle_deduplicates_across_loads(spark, awkward, out):
    result = collect_rows(warehouse_load_cycle(spark, awkward, out))
    rows_by_load = {
        name: rows for (name,), rows in group_rows(result, "loaded_by").items()
    }
    assert len(rows_by_load["listings"]) == len(awkward.rows("listings"))

    crawl = Crawl(awkward)
    walks = [walk for (_, url), walk in crawl.walks.items() if "/lst?" in url]
    feed_cards = [card for walk in walks for card in walk["cards"]]
    record_sources = {
        "csv_load_only_new": lambda _: collect_rows(
            staging.csv_load_only_new(spark, awkward)
        ),
        "staged_record_load": lambda _: awkward.rows("staged_records"),
        "daily_listing_load": crawl.daily_load,
        "newest_first_load": lambda known_ids: crawl.load(feed_cards, known_ids),
        "stream_detail_ingest": lambda _: [
            p.stored({}) for p in crawl.pages if p.status == "ok"
        ],
    }
    known_ids = set(crawl.known)
    for name, get_records in record_sources.items():
        new_ids = (
            {row["record_id"] for row in get_records(known_ids)}
            - known_ids
            - {None, "", "None", "nan"}
        )
        assert {row["record_id"] for row in rows_by_load.get(name, [])} == new_ids, name
        known_ids |= new_ids
    counts = {
        name: len(rows_by_load.get(name, [])) for name in ["listings", *record_sources]
    }
    assert collect_rows(read_current_table(spark, f"{out}/counts")) == [counts]

    assert_rows_equal(warehouse_load_cycle(spark, awkward, out), result)
    assert upkeep.typed_listings(spark, out).count() == len(result)


def test_backfill_fills_only_nulls_and_is_idempotent(spark, data, out):
    valid_pages = [page for page in Crawl(data).pages if page.status == "ok"]
    latest_pages = {
        p.value("record_id"): p
        for p in sorted(valid_pages, key=lambda p: p.fetch["fetched_at"])
    }
    expected = data.rows("listings")
    fill_counts = Counter()
    for row in expected:
        if page := latest_pages.get(row["record_id"]):
            for name, value in page.stored({}).items():
                if row[name] is None and value is not None and name != "options":
                    row[name] = value
                    fill_counts[
                        row["record_id"], name, value, page.fetch["fetch_id"]
                    ] += 1
    assert fill_counts
    result = upkeep.warehouse_backfill(spark, data, target=out)
    assert sorted(map(tuple, result.collect())) == sorted(
        (*fill, n) for fill, n in fill_counts.items()
    )
    assert upkeep.warehouse_backfill(spark, data, target=out).isEmpty()
    assert tuple(Warehouse(spark, out).read().columns) == RECORD_COLUMNS
    assert_rows_equal(Warehouse(spark, out).read(), expected)
