"""Test the merge's query plans, shuffle size and edge cases using synthetic pages."""

from random import Random

from forecourt.operators.backfill import get_latest_page_values
from forecourt.operators.merge import (
    count_field_sources,
    merge_records_without_cards,
    with_detail_pages,
)
from forecourt.operators.records import known_ids
from forecourt.plans.extraction import field_provenance
from forecourt.plans.warehouse_upkeep import warehouse_backfill
from forecourt.settings import DEFAULT_SITE
from forecourt.sources.tables import read_table
from tests.support import builders as build
from tests.support.shuffles import measure_shuffle_write

RESULTS_URL = f"{build.FEED_URL}&page=1"


def test_join_on_merged_id_does_not_recompute_merge(spark, awkward):
    existing_ids = known_ids(read_table(spark, awkward, "listings"))
    latest_df = get_latest_page_values(
        read_table(spark, awkward, "detail_pages"), existing_ids, DEFAULT_SITE
    )
    plan = latest_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Body type") == 1


def test_record_id_comes_only_from_json_document(spark, folder):
    id_section = build.section("basic-details", [("record_id", "from a section")])
    ids = ["a", 7, 0, False, None, "", "None", "nan"]
    pages = [build.detail_page({"id": ad_id}, id_section) for ad_id in ids] + [
        id_section,
        "",
        None,
    ]
    crawl = folder(
        detail_pages=build.fetch_log(*[build.fetch("url", page) for page in pages])
    )
    fetches = read_table(spark, crawl, "detail_pages")
    merged = merge_records_without_cards(fetches, ["fetch_id"], DEFAULT_SITE).collect()
    actual = {row.fetch_id: row.record_id for row in merged}
    assert actual == dict.fromkeys(range(1, len(pages) + 1)) | {
        1: "a",
        2: "7",
        8: "nan",
    }


def test_backfill_handles_null_duplicate_and_empty_values(spark, folder):
    vehicle = {
        "gears": 0,
        "numberOfSeats": "null",
        "numberOfDoors": "nan",
        "hadAccident": False,
    }
    pairs = [
        ("Gears", "4"),
        ("Seats", "2"),
        ("Doors", "3"),
        ("Type", "Used"),
        ("condition", ""),
    ]
    page = build.detail_page(
        {"id": "a", "vehicle": vehicle}, build.section("basic-details", pairs)
    )
    older_page = build.detail_page({"id": "a", "vehicle": {"make": "Alva"}})
    fetches = build.fetch_log(
        *[build.fetch(None, html) for html in (older_page, page, "", None)]
    )
    listings = [build.listing("a"), build.listing("a", seats=""), build.listing(None)]
    result = warehouse_backfill(
        spark, folder(detail_pages=fetches * 2, listings=listings)
    )
    assert sorted(map(tuple, result.collect())) == [
        ("a", "gears", "4", 2, 2),
        ("a", "seats", "2", 2, 1),
        ("a", "vehicle_hadaccident", "False", 2, 2),
    ]


def test_provenance_does_not_shuffle_detail_page_text(spark, folder, like_a_cluster):
    def measure_shuffle_bytes(n_bytes: int) -> int:
        cards, fetches = [], []
        for n in range(100):
            text = Random(n).randbytes(n_bytes).hex()
            notes = build.section("seller-notes", [("engine", text)])
            page = build.detail_page({"id": f"ad{n}", "description": text}, notes)
            cards.append(build.card(f"ad{n}"))
            fetches.append(build.fetch(f"{build.BASE_URL}/offers/ad{n}", page))
        crawl = folder(
            search_pages=build.fetch_log(build.fetch(RESULTS_URL, "".join(cards)))
        )
        # Write one file per core so the pages are parsed without repartitioning.
        for part in range(4):
            crawl.deliver("detail_pages", build.fetch_log(*fetches)[part::4])
        return measure_shuffle_write(
            spark, lambda: field_provenance(spark, crawl).collect()
        )

    assert 0 < measure_shuffle_bytes(5000) < measure_shuffle_bytes(1) + 5000


def test_provenance_handles_null_duplicate_and_empty_values(spark, folder):
    document = {
        "id": "a",
        "prices": {"public": {"priceRaw": 0}},
        "vehicle": {"hadAccident": False},
    }
    page = build.detail_page(document, build.section("basic-details", [("price", "7")]))
    prices = {
        "a": "5",
        "b": "None",
        "c": "",
        "keyless": "5",
        "empty": "5",
        "unfetched": "5",
    }
    cards = (
        "".join(build.card(ad, price=price) for ad, price in prices.items())
        + "<article>"
    )
    pages = {
        "a": page,
        "b": page,
        "c": page,
        "keyless": build.detail_page({}),
        "empty": None,
    }
    details = [
        build.fetch(f"{build.BASE_URL}/offers/{ad}", html) for ad, html in pages.items()
    ]
    searches = [
        build.fetch(RESULTS_URL, cards, run_id=run_id) for run_id in (1, 1, None)
    ]
    crawl = folder(
        search_pages=build.fetch_log(*searches),
        detail_pages=build.fetch_log(
            *details, *details, build.fetch(None, page, run_id=None)
        ),
    )
    counts = {name: rest for name, *rest in field_provenance(spark, crawl).collect()}
    assert counts["price"] == [0, 1, 2, 0, 3]
    assert counts["vehicle_hadaccident"] == [3, 0, 0, 0, 0]
    assert counts["model_orig"] == [0, 0, 0, 3, 0]

    link_df = spark.createDataFrame(
        [(1, f"{build.BASE_URL}/offers/a")], "run_id bigint, ad_url string"
    )
    unflagged_df = with_detail_pages(link_df, read_table(spark, crawl, "detail_pages"))
    counts = {name: rest for name, *rest in count_field_sources(unflagged_df).collect()}
    assert (counts["ad_url"], counts["price"]) == ([0, 1, 0, 0, 0], [0, 0, 1, 0, 1])
