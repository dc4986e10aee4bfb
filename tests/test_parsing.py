"""Tests for Arrow batch size limits when parsing fetch logs. All pages are synthetic."""

import pytest

from forecourt.operators.parsing import parse_html
from forecourt.plans import crawl_load, crawl_monitoring, extraction, load_cycle
from tests.support import builders as build

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
AD_IDS = [f"ad{n:03}" for n in range(200)]


@pytest.fixture(autouse=True)
def default_batches(spark):
    original_limit = spark.conf.get(BATCH_SETTING)
    spark.conf.unset(BATCH_SETTING)
    yield
    spark.conf.set(BATCH_SETTING, original_limit)


@pytest.fixture
def largest_batches(spark, monkeypatch, tmp_path_factory):
    """Return a getter for the largest `mapInArrow` input ("bytes") or output ("rows") batch size."""
    metrics_dir = tmp_path_factory.mktemp("batches")
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def record_batch_sizes(batches, metric, size_fn):
        for batch in batches:
            (metrics_dir / f"{size_fn(batch)}.{metric}").touch()
            yield batch

    def instrumented_map_in_arrow(df, func, schema):
        def wrapper(batches):
            input_batches = record_batch_sizes(
                batches, "bytes", lambda batch: batch.nbytes
            )
            return record_batch_sizes(func(input_batches), "rows", len)

        return map_in_arrow(df, wrapper, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", instrumented_map_in_arrow)
    return lambda metric: max(
        int(path.stem) for path in metrics_dir.glob(f"*.{metric}")
    )


@pytest.fixture
def long_crawl(folder):
    """Build one crawl run per ID in `AD_IDS`, with 100 KB search, feed and detail pages."""
    search_url = build.make_search_url("alva", "one")
    padding = "x" * 100_000
    search_fetches, detail_fetches = [], []
    for run_id, ad_id in enumerate(AD_IDS):
        page = build.search_page(1, [build.card(ad_id)]) + padding
        for url in (search_url, f"{search_url}&page=1", f"{build.FEED_URL}&page=1"):
            search_fetches.append(build.fetch(url, page, run_id=run_id))
        page = build.detail_page({"id": ad_id}) + padding
        detail_fetches.append(
            build.fetch(f"{build.BASE_URL}/offers/{ad_id}", page, run_id=run_id)
        )
    return folder(
        taxonomy=build.sheet(("Alva", "One", "All")),
        search_pages=build.fetch_log(*search_fetches),
        detail_pages=build.fetch_log(*detail_fetches),
    )


def parse_page_lengths(spark, n_pages, html_expr):
    pages_df = spark.range(n_pages, numPartitions=1).selectExpr(
        "id", f"{html_expr} AS html"
    )
    return parse_html(pages_df, lambda page: {"n_chars": len(page)}, {"n_chars": "int"})


def test_parse_html_limits_input_batch_bytes(spark, largest_batches):
    rows = parse_page_lengths(spark, 200, "repeat('x', int(100000 + id))").collect()
    assert rows == [(n, 100_000 + n) for n in range(200)]
    assert largest_batches("bytes") < 3 << 20


def test_parse_html_limits_output_batch_rows(spark, largest_batches):
    rows = parse_page_lengths(
        spark, 3000, "IF(id % 7 = 0, NULL, repeat('x', int(id % 50)))"
    ).collect()
    assert rows == [(n, n % 50 if n % 7 else None) for n in range(3000)]
    assert largest_batches("rows") <= 256


def test_parse_html_respects_lower_session_batch_limit(spark, largest_batches):
    spark.conf.set(BATCH_SETTING, "64k")
    assert (
        len(parse_page_lengths(spark, 1000, "repeat('x', int(1000 + id))").collect())
        == 1000
    )
    assert largest_batches("bytes") < 100_000


def test_warehouse_load_cycle_limits_batch_bytes(spark, long_crawl, largest_batches):
    stored_df = load_cycle.warehouse_load_cycle(spark, long_crawl).select(
        "record_id", "loaded_by"
    )
    assert sorted(stored_df.collect()) == [
        (ad_id, "daily_listing_load") for ad_id in AD_IDS
    ]
    assert largest_batches("bytes") < 3 << 20


def test_detail_fetch_waste_limits_batch_bytes(spark, long_crawl, largest_batches):
    counts_df = crawl_monitoring.detail_fetch_waste(spark, long_crawl).select(
        "purpose", "n_fetches"
    )
    assert counts_df.collect() == [("needed", 1)] * len(AD_IDS)
    assert largest_batches("bytes") < 3 << 20


def test_daily_load_restart_limits_batch_bytes(spark, long_crawl, largest_batches):
    audit_df = crawl_load.daily_load_restart(spark, long_crawl).select(
        "record_id", "n_rows"
    )
    assert sorted(audit_df.collect()) == [(ad_id, 1) for ad_id in AD_IDS]
    assert largest_batches("bytes") < 3 << 20


def test_merged_records_limits_batch_bytes(spark, long_crawl, largest_batches):
    records_df = extraction.merged_records(spark, long_crawl).select(
        "record_id", "ad_title"
    )
    assert sorted(records_df.collect()) == [(ad_id, f"Ad {ad_id}") for ad_id in AD_IDS]
    assert largest_batches("bytes") < 3 << 20


def test_listing_json_fields_limits_batch_bytes(spark, long_crawl, largest_batches):
    fields_df = extraction.listing_json_fields(spark, long_crawl)
    assert sorted(row.record_id for row in fields_df.collect()) == AD_IDS
    assert largest_batches("bytes") < 3 << 20


def test_newest_first_load_limits_batch_bytes(spark, long_crawl, largest_batches):
    appended_df = crawl_load.newest_first_load(spark, long_crawl)
    assert sorted(row.record_id for row in appended_df.collect()) == AD_IDS
    assert largest_batches("bytes") < 3 << 20
