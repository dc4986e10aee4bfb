"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from forecourt.plain_sql import plain_sql
from forecourt.sources import storage
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.detail_ingest import stream_detail_ingest
from forecourt.streaming.fetch_log import (
    stream_card_detail_join,
    stream_failure_bursts,
    stream_fetch_health,
)
from forecourt.streaming.runner import TriggerConfig
from forecourt.streaming.staged import stream_latest_price, stream_new_records
from tests.support import brute_force
from tests.support import builders as build
from tests.support.brute_force import Crawl
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.shuffles import measure_shuffle_write

STREAMED_TABLES = ("search_pages", "detail_pages", "staged_records")


def run_incrementally_with_restart(spark, job, source, make_dataset, output_dir):
    """Stream each table in random order as three files, simulating a crash in the first batch."""
    tables = {table: source.rows(table) for table in STREAMED_TABLES}
    for rows in tables.values():
        Random(1).shuffle(rows)
    stream_input = make_dataset(
        listings=source.rows("listings"),
        **{name: rows[::3] for name, rows in tables.items()},
    )
    job(spark, stream_input, output_dir, TriggerConfig(files_per_batch=1))
    # Delete the commit log entries so Spark treats the batch as incomplete and replays it.
    for commit_file in Path(output_dir, "progress", "commits").iterdir():
        commit_file.unlink()
    for name, rows in tables.items():
        stream_input.deliver(name, rows[1::3])
        stream_input.deliver(name, rows[2::3])
    return job(spark, stream_input, output_dir, TriggerConfig(files_per_batch=1))


@pytest.mark.parametrize(
    "job", [stream_latest_price, stream_fetch_health, stream_failure_bursts]
)
def test_streaming_aggregates_match_batch_results(spark, awkward, folder, out, job):
    assert_rows_equal(
        run_incrementally_with_restart(spark, job, awkward, folder, out),
        awkward.query(plain_sql(job)),
    )


def test_loads_new_records_and_quarantines_rows_without_a_key(
    spark, awkward, folder, out
):
    result_df = run_incrementally_with_restart(
        spark, stream_new_records, awkward, folder, out
    )
    assert_rows_equal(result_df, awkward.query(plain_sql(stream_new_records)))
    missing_key_query = """
        SELECT DISTINCT row_id FROM staged_records
        WHERE coalesce(record_id, '') IN ('', 'None', 'nan')
    """
    assert_rows_equal(
        spark.read.parquet(f"{out}/quarantine").select("row_id"),
        awkward.query(missing_key_query),
    )


def expected_matches(dataset) -> list[dict]:
    crawl = Crawl(dataset)
    return [
        card
        | {"search_fetch_id": card["fetch_id"], "detail_fetch_id": detail["fetch_id"]}
        | {
            "delay_ms": delay // timedelta(milliseconds=1),
            "readable": brute_force.readable(detail),
        }
        for fetch in crawl.searches
        if not brute_force.is_probe(fetch)
        for card in brute_force.cards(fetch)
        for detail in crawl.fetches.get((card["run_id"], card["ad_url"]), [])
        if timedelta()
        <= (delay := detail["fetched_at"] - card["fetched_at"])
        <= timedelta(minutes=5)
    ]


def test_card_detail_join_handles_out_of_order_arrival(spark, awkward, folder, out):
    expected = expected_matches(awkward)
    assert {0, 300_000} <= {match["delay_ms"] for match in expected}
    assert_rows_equal(
        run_incrementally_with_restart(
            spark, stream_card_detail_join, awkward, folder, out
        ),
        expected,
    )


def test_card_detail_join_does_not_use_state_store(spark, sample, out):
    assert_rows_equal(
        stream_card_detail_join(spark, sample, out), expected_matches(sample)
    )
    assert not Path(out, "progress", "state").exists()


@pytest.mark.parametrize(
    "job",
    [
        stream_new_records,
        stream_detail_ingest,
        stream_failure_bursts,
        stream_card_detail_join,
    ],
)
def test_batch_shuffle_write_stays_bounded_as_history_grows(
    spark, folder, out, like_a_cluster, job
):
    stream_input = folder()

    def measure_batch_shuffle(ad_ids: range) -> int:
        timestamps = {"fetched_at": build.at(0), "scraped_at": build.at(0)}
        row_factories = {
            "search_pages": lambda n: build.fetch(
                f"{build.FEED_URL}&page=1", build.card(str(n))
            ),
            "detail_pages": lambda n: build.fetch(
                f"{build.BASE_URL}/offers/{n}",
                build.detail_page({"id": str(n)}) if n % 2 else None,
            ),
            "staged_records": lambda n: {"row_id": n, "record_id": str(n)},
        }
        for table, make_row in row_factories.items():
            stream_input.deliver(
                table,
                [
                    make_row(n) | timestamps | {"fetch_id": n, "run_id": n}
                    for n in ad_ids
                ],
            )
        return measure_shuffle_write(spark, lambda: job(spark, stream_input, out))

    batches = range(10), range(10, 20), range(30, 10_000), range(20, 30)
    _, baseline_shuffle, backfill_shuffle, final_shuffle = map(
        measure_batch_shuffle, batches
    )
    assert backfill_shuffle > 10 * baseline_shuffle
    assert final_shuffle < 1.5 * baseline_shuffle


def test_ingest_stores_earliest_fetch_per_new_ad(spark, data, folder, out):
    crawl = Crawl(data)
    first_page_by_id = {
        page.value("record_id"): page
        for page in reversed(crawl.pages)
        if page.status == "ok"
    }
    expected = [
        page.stored({"ad_url": page.fetch["url"], "fetch_id": page.fetch["fetch_id"]})
        for record_id, page in first_page_by_id.items()
        if record_id not in crawl.known
    ]
    assert_rows_equal(
        run_incrementally_with_restart(spark, stream_detail_ingest, data, folder, out),
        expected,
    )
    assert_rows_equal(
        Warehouse(spark, f"{out}/warehouse").read(), data.rows("listings") + expected
    )

    rejected_rows = [
        page.fetch | {"reason": page.status}
        for page in crawl.pages
        if page.status != "ok"
    ]
    assert_rows_equal(
        spark.read.parquet(f"{out}/quarantine").drop("batch"), rejected_rows
    )
    batch_counts = collect_rows(spark.read.parquet(f"{out}/batch_counts"))
    totals = [
        sum(batch[name] for batch in batch_counts)
        for name in ("n_read", "n_rejected", "n_written")
    ]
    assert totals == [len(crawl.pages), len(rejected_rows), len(expected)]
    assert any(batch["n_corrected"] for batch in batch_counts)


def test_ingest_recovers_from_failure_before_each_commit(
    spark, folder, out, monkeypatch
):
    earlier_fetch, later_fetch, other_fetch = build.fetch_log(
        *[
            build.fetch(url, build.detail_page({"id": ad_id}))
            for url, ad_id in [("early", "a"), ("late", "a"), ("other", "b")]
        ]
    )
    stream_input = folder(detail_pages=[later_fetch])
    stream_detail_ingest(spark, stream_input, out)
    stream_input.deliver("detail_pages", [earlier_fetch, other_fetch])

    original_commit = storage.commit
    for table in ("_corrections", "origins", "warehouse"):

        def failing_commit(session, root, name, write, table=table):
            if root.endswith(table):
                raise OSError("storage is down")
            return original_commit(session, root, name, write)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="storage is down"
        ):
            patch.setattr(storage, "commit", failing_commit)
            stream_detail_ingest(spark, stream_input, out)

    result_df = stream_detail_ingest(spark, stream_input, out).select(
        "record_id", "fetch_id", "ad_url"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("a", 1, "early"),
        ("b", 3, "other"),
    ]
