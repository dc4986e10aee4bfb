"""Test that large values do not cause dropped rows or stalled tasks."""

import time

from forecourt.functions.markup import Page
from forecourt.operators.csv_files import parse_staged_csv_records
from forecourt.plans import crawl_monitoring, crawl_planning, extraction
from forecourt.sources.csv_parts import read_csv_files
from forecourt.sources.tables import read_table
from tests.support import builders as build
from tests.support.compare import assert_rows_equal, collect_rows


def test_pages_with_large_numbers_or_deep_nesting_are_valid(spark, folder):
    page = build.detail_page(
        {"id": "a", "vehicle": {"equipment": {"x": [{"id": "Rack"}], "y": 1}}}
    )
    large_values = ["9" * 4400, "[" * 30_000 + "]" * 30_000]
    pages = [
        page.replace('"id": "a"', f'"id": "a", "extra": {value}')
        for value in large_values
    ]
    pages.append(page.replace('"y": 1', '"y": 1e999'))
    data = folder(
        detail_pages=build.fetch_log(*[build.fetch("a", html) for html in pages])
    )
    statuses = extraction.detail_page_validation(spark, data).select("status")
    assert_rows_equal(statuses, [{"status": "ok"}] * 3)
    assert_rows_equal(
        extraction.equipment_features(spark, data).select("feature"),
        [{"feature": "Rack"}],
    )


def test_large_page_number_does_not_stop_pagination(spark, folder):
    page = build.search_page(1, [build.card("a")], labels=[1, 3_000_000_000])
    fetches = [build.fetch(f"{build.FEED_URL}&page={n}", page) for n in (1, 2)]
    data = folder(search_pages=build.fetch_log(*fetches))
    (walk,) = collect_rows(crawl_monitoring.page_walk(spark, data))
    assert (walk["pages_read"], walk["stop_reason"]) == (2, "missing")


def test_page_requests_cover_full_pagination_range(spark, folder):
    fetch = build.fetch(f"{build.FEED_URL}&page=1", build.search_page(labels=[131_073]))
    pages = crawl_monitoring.page_requests(
        spark, folder(search_pages=build.fetch_log(fetch))
    )
    assert sorted(pages.select("page").toArrow()["page"].to_pylist()) == list(
        range(1, 131_074)
    )


def test_unmatched_end_tags_are_parsed_in_linear_time():
    start_time = time.process_time()
    assert len(Page("<p>x</i>" * 100_000).find_all("p")) == 100_000
    assert time.process_time() - start_time < 5


def test_suggestions_handle_very_long_model_names(spark, folder):
    name = "".join(map(str, range(700)))
    data = folder(
        taxonomy=build.sheet(("Alva", name, "All")),
        offers=[build.offer(1, model=f"x{name[:-1]}")],
    )
    (row,) = collect_rows(crawl_planning.model_name_suggestions(spark, data))
    assert (row["suggestion"], row["distance"]) == (name, 2)


def test_chunked_csv_read_matches_whole_file_read(spark, awkward, tmp_path):
    for file in awkward.rows("staged_files"):
        (tmp_path / f"{file['file_id']} 100%.csv").write_bytes(
            file["csv_text"].encode()
        )
    chunks = read_csv_files(spark, str(tmp_path), part_chars=16)
    assert chunks.count() > 2 * len(awkward.rows("staged_files"))
    expected = collect_rows(
        parse_staged_csv_records(read_table(spark, awkward, "staged_files"))
    )
    assert_rows_equal(
        parse_staged_csv_records(chunks).drop("file_id", "written_at", "file_name"),
        expected,
    )
