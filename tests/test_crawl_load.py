"""Test that loads match a brute-force crawl replay and are idempotent, even across restarts."""

from random import Random

import pytest
from pyspark import TaskContext

from forecourt.cli import main
from forecourt.functions.page_readers import read_detail_page, read_search_page
from forecourt.operators import detail_pages, search_pages
from forecourt.plans import crawl_load
from forecourt.plans.crawl_load import LoadPaths, run_daily_load
from forecourt.plans.crawl_monitoring import card_load_outcomes
from forecourt.plans.crawl_planning import overflow_report_replay
from forecourt.schema import RECORD_COLUMNS
from forecourt.sources.outputs import read_current_csv, read_current_table
from forecourt.sources.tables import read_table
from forecourt.sources.warehouse import Warehouse
from tests.support import builders as build
from tests.support.brute_force import Crawl, DetailFetch, cards, group_rows, is_probe
from tests.support.builders import (
    BASE_URL,
    make_search_url,
    card,
    detail_page,
    fetch,
    search_page,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.shuffles import measure_shuffle_write


def test_daily_load_appends_new_records_and_preserves_existing_rows(spark, data, out):
    crawl = Crawl(data)
    expected = crawl.daily_load(crawl.known)
    appended_df = crawl_load.daily_listing_load(spark, data, out)
    assert expected
    assert appended_df.dtypes == [(column, "string") for column in RECORD_COLUMNS]
    assert_rows_equal(appended_df, expected)
    assert_rows_equal(
        Warehouse(spark, f"{out}/warehouse").read(), data.rows("listings") + expected
    )


def test_full_reload(spark, awkward, like_a_cluster):
    assert_rows_equal(
        crawl_load.full_reload(spark, awkward), Crawl(awkward).daily_load(known=set())
    )


def test_smoke_load(spark, data):
    crawl = Crawl(data)
    expected = crawl.daily_load(crawl.known, test_mode=True)
    assert expected
    assert_rows_equal(crawl_load.smoke_load(spark, data), expected)


def test_daily_load_restart(spark, sample):
    crawl = Crawl(sample)
    target_rows = sample.rows("listings") + crawl.daily_load(crawl.known)
    expected = [
        {
            "record_id": record_id,
            "n_rows": len(rows),
            "is_new": record_id not in crawl.known,
        }
        | {"last_scraped": max(row["date_scraped"] for row in rows)}
        for (record_id,), rows in group_rows(target_rows, "record_id").items()
        if record_id is not None
    ]
    assert_rows_equal(crawl_load.daily_load_restart(spark, sample), expected)


def test_feed_load_appends_new_records_once(spark, data, out):
    crawl = Crawl(data)
    feeds = [
        search
        for (_, url), search in crawl.walks.items()
        if url.startswith(f"{BASE_URL}/lst?")
    ]
    expected = crawl.load(
        [card for feed in feeds for card in feed["cards"]], crawl.known
    )
    assert expected
    assert_rows_equal(crawl_load.newest_first_load(spark, data, out), expected)
    assert crawl_load.newest_first_load(spark, data, out).isEmpty()


@pytest.fixture
def small_load(spark, folder, out):
    """Set up two makes, where the second reuses a card GUID from the first for a different ad."""
    alva_url = make_search_url("alva", "one")
    zed_url = make_search_url("zed", "two", 1940, 1940, "van", "M")
    alva_cards = [card(guid) for guid in ("known", "a1", "gone", "broken", "alias")] + [
        "<article></article>"
    ]
    data_dir = folder(
        taxonomy=build.sheet(("Alva", "One", "All"), ("Zed", "Two", "1940")),
        listings=[build.listing("known")],
        search_pages=build.fetch_log(
            fetch(alva_url, search_page(6)),
            fetch(f"{alva_url}&page=1", search_page(6, alva_cards)),
            *[
                fetch(
                    make_search_url("zed", "two", 1940, *(1940, "van", "M")[:n]),
                    search_page(500),
                )
                for n in range(4)
            ],
            fetch(
                f"{zed_url}&page=1",
                search_page(500, [card("z1"), card("a1", link="z2")]),
            ),
        ),
        detail_pages=build.fetch_log(
            *[
                fetch(f"{BASE_URL}/offers/{ad_id}", detail_page({"id": ad_id}))
                for ad_id in ("a1", "z1", "z2")
            ],
            fetch(
                f"{BASE_URL}/offers/known", detail_page({"id": "behind a known card"})
            ),
            fetch(f"{BASE_URL}/offers/alias", detail_page({"id": "known"})),
            fetch(f"{BASE_URL}/offers/gone", "Not found", http_status=404),
            fetch(f"{BASE_URL}/offers/broken", build.data_script("{")),
        ),
    )
    paths = LoadPaths.in_folders(data_dir, out)
    Warehouse.copy_of(read_table(spark, data_dir, "listings"), paths.target)
    return paths


def stored_ids(spark, paths):
    return sorted(
        row["record_id"] for row in collect_rows(Warehouse(spark, paths.target).read())
    )


def test_rerun_appends_nothing_and_reports_reflect_latest_run(spark, small_load):
    counts = run_daily_load(spark, small_load).counts
    assert counts == {
        "n_cards": 8,
        "n_known_cards": 1,
        "n_cards_without_link": 1,
        "n_failed_links": 1,
        "n_rejected_pages": 1,
        "n_known_records": 1,
        "n_unprobed_models": 0,
        "n_written": 3,
    }
    run_daily_load(spark, small_load)
    assert stored_ids(spark, small_load) == ["a1", "known", "z1", "z2"]
    assert_rows_equal(
        read_current_table(spark, small_load.counts),
        [counts | {"n_known_cards": 4, "n_written": 0}],
    )

    def read_report(path, columns):
        report_df = read_current_csv(
            spark, path, ", ".join(f"{name} string" for name in columns.split())
        )
        return sorted(tuple(row) for row in report_df.collect())

    assert read_report(small_load.overflow, "make model year body_type gear") == [
        ("zed", "two", "1940", "van", "M")
    ]
    assert read_report(
        small_load.failed_links, "run_id link reason http_status n_fetches"
    ) == [("1", f"{BASE_URL}/offers/gone", "http_error", "404", "1")]
    assert read_report(
        small_load.rejected_cards, "run_id fetch_id position guid ad_url reason"
    ) == [
        ("1", "2", "4", "broken", f"{BASE_URL}/offers/broken", "bad_json"),
        ("1", "2", "6", None, None, "no_link"),
    ]


def test_restart_after_partial_load_does_not_skip_cards(spark, small_load):
    run_daily_load(spark, small_load, n_commits=5, stop_after=1)
    assert stored_ids(spark, small_load) == ["a1", "known"]
    run_daily_load(spark, small_load, n_commits=5)
    assert stored_ids(spark, small_load) == ["a1", "known", "z1", "z2"]


def test_records_and_counts_are_exact_when_tasks_are_retried(
    spark, small_load, like_a_cluster, monkeypatch, tmp_path
):
    failure_marker = tmp_path / "has_failed"

    def fail_first_attempt(*args, **kwargs):
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("worker lost")
        return read_detail_page(*args, **kwargs)

    monkeypatch.setattr(
        "forecourt.operators.detail_pages.read_detail_page", fail_first_attempt
    )
    counts = run_daily_load(spark, small_load).counts
    assert failure_marker.exists()
    assert stored_ids(spark, small_load) == ["a1", "known", "z1", "z2"]
    assert (
        counts["n_failed_links"],
        counts["n_rejected_pages"],
        counts["n_written"],
    ) == (1, 1, 3)


def test_only_needed_pages_are_parsed_or_shuffled(
    spark, folder, like_a_cluster, monkeypatch
):
    n_parsed = spark.sparkContext.accumulator(0)

    def count_calls(reader):
        return lambda *args, **kwargs: n_parsed.add(1) or reader(*args, **kwargs)

    monkeypatch.setattr(search_pages, "read_search_page", count_calls(read_search_page))
    monkeypatch.setattr(detail_pages, "read_detail_page", count_calls(read_detail_page))

    def measure_load(n_unneeded: int) -> tuple[int, int]:
        padding = [f"<p>{Random(n).randbytes(5000).hex()}" for n in range(n_unneeded)]
        alva_url = make_search_url("alva", "one")
        zed_url = make_search_url("zed", "two")
        data_dir = folder(
            taxonomy=build.sheet(("Alva", "One", "All"), ("Zed", "Two", "All")),
            search_pages=build.fetch_log(
                *[
                    fetch(url, search_page(1, [card("a")]))
                    for url in (alva_url, f"{alva_url}&page=1", zed_url)
                ],
                *[
                    fetch(f"{zed_url}&page={n}", card(n) + text)
                    for n, text in enumerate(padding, 1)
                ],
            ),
            detail_pages=build.fetch_log(
                fetch(f"{BASE_URL}/offers/a", detail_page({"id": "a"})),
                *[
                    fetch(f"{BASE_URL}/offers/{n}", text)
                    for n, text in enumerate(padding, 1)
                ],
            ),
        )
        n_parsed.value = 0
        return (
            measure_shuffle_write(
                spark, lambda: crawl_load.smoke_load(spark, data_dir)
            ),
            n_parsed.value,
        )

    (small_bytes, small_parsed), (large_bytes, large_parsed) = measure_load(
        10
    ), measure_load(200)
    assert small_parsed == large_parsed == 4
    assert 0 < small_bytes < large_bytes < small_bytes + 50_000


def expected_outcomes(crawl) -> list[dict]:
    leaf_keys = {(leaf["run_id"], leaf["url"]) for leaf in crawl.leaves()}
    read_fetch_ids = {card["fetch_id"] for card in crawl.planned_cards()}
    loaded_keys = {
        (row["fetch_id"], row["position"]) for row in crawl.daily_load(crawl.known)
    }
    outcomes = []
    for page in (page for page in crawl.searches if not is_probe(page)):
        run_id, url = page["run_id"], page["url"].rpartition("&page=")[0]
        slugs = url.rpartition("?")[0].split("/")[4:6]
        plans = [
            row
            for row in crawl.models
            if [row["make_slug"], row["model_slug"]] == slugs
        ]
        for card_row in cards(page):
            detail = DetailFetch(crawl.last(run_id, card_row["ad_url"]))
            record_id = detail.value("record_id") if detail.status == "ok" else None
            conditions = {
                "feed": url.startswith(f"{BASE_URL}/lst?"),
                "unwanted_model": not plans,
                "plan_not_probed": not any(
                    crawl.last(run_id, make_search_url(*slugs, model["year_to"]))
                    for model in plans
                ),
                "off_plan": (run_id, url) not in leaf_keys,
                "not_read": page["fetch_id"] not in read_fetch_ids,
                "known": card_row["guid"] in crawl.known,
                "no_link": card_row["ad_url"] is None,
                "not_fetched": detail.fetch is None,
                detail.status: record_id is None,
                "known_document": record_id in crawl.known,
                "loaded": (page["fetch_id"], card_row["position"]) in loaded_keys,
                "repeat": True,
            }
            outcome = next(name for name, applies in conditions.items() if applies)
            if outcome not in ("known_document", "loaded", "repeat"):
                record_id = None
            outcomes.append(card_row | {"outcome": outcome, "record_id": record_id})
    return outcomes


def test_every_card_has_expected_load_outcome(spark, data):
    expected = expected_outcomes(Crawl(data))
    assert len({row["outcome"] for row in expected}) >= 10
    assert_rows_equal(card_load_outcomes(spark, data), expected)


def test_overflow_report_is_overwritten_and_replayed(spark, awkward, folder, out):
    leaves = [leaf for leaf in Crawl(awkward).leaves() if leaf["overflow"]]
    expected = [
        leaf
        | {
            "make": leaf["make_slug"],
            "model": leaf["model_slug"],
            "n_runs": 1 + len(others),
        }
        for leaf, *others in group_rows(leaves, "url").values()
    ]
    assert expected
    for _ in range(2):
        assert_rows_equal(
            overflow_report_replay(spark, awkward, overflow=out), expected
        )
    assert overflow_report_replay(spark, folder(), overflow=out).isEmpty()


def test_daily_load_overflow_report_can_be_replayed(
    spark, small_load, tmp_path, capsys
):
    run_daily_load(spark, small_load)
    path_args = ["--data", "unused", "--out", f"{tmp_path}/replay"]
    main(
        [
            "run",
            "overflow_replay",
            *path_args,
            "--set",
            f"overflow={small_load.overflow}",
        ]
    )
    searches_df = spark.read.parquet(capsys.readouterr().out.strip()).select("url")
    assert_rows_equal(
        searches_df, [{"url": make_search_url("zed", "two", 1940, 1940, "van", "M")}]
    )
