"""Test the crawl monitoring jobs against a brute-force replay of the fetch log."""

import re

from forecourt.plans import crawl_monitoring as monitoring
from forecourt.sources.outputs import read_current_csv
from tests.support import brute_force
from tests.support.brute_force import Crawl, group_rows, readable
from tests.support.builders import make_search_url
from tests.support.compare import assert_rows_equal, collect_rows


def guids(cards: list[dict]) -> list[str]:
    return [card["guid"] for card in cards if card["guid"] is not None]


def test_model_crawl_status(spark, data):
    crawl = Crawl(data)
    probes = group_rows(crawl.searches, "url")
    limits = {
        0: "no_hits",
        400: "one_search",
        100_000: "split",
        10**9: "unknown_to_site",
    }
    expected = []
    for model in crawl.models:
        model_probes = probes.get(
            (
                make_search_url(
                    model["make_slug"], model["model_slug"], model["year_to"]
                ),
            ),
            [],
        )
        latest = {
            "run_id": None,
            "hits": None,
            "state": "count_unknown" if model_probes else "never_probed",
        }
        for probe in model_probes:
            if (hits := brute_force.hits(probe)) >= 0:
                state = next(name for limit, name in limits.items() if hits <= limit)
                latest = {"run_id": probe["run_id"], "hits": hits, "state": state}
        expected.append(model | latest | {"n_probes": len(model_probes)})
    assert_rows_equal(monitoring.model_crawl_status(spark, data), expected)


def test_page_requests(spark, data):
    crawl = Crawl(data)
    expected = []
    for (run_id, url), walk in crawl.walks.items():
        for page in range(1, walk["last_page"] + 1):
            page_url = f"{url}&page={page}"
            n_fetches = len(crawl.fetches.get((run_id, page_url), []))
            expected.append(
                walk | {"page": page, "page_url": page_url, "n_fetches": n_fetches}
            )
    assert_rows_equal(monitoring.page_requests(spark, data), expected)


def test_page_walk(spark, data):
    assert_rows_equal(monitoring.page_walk(spark, data), Crawl(data).walks.values())


def test_edge_case_data_covers_all_stop_reasons(awkward):
    reasons = {walk["stop_reason"] for walk in Crawl(awkward).walks.values()}
    assert reasons == {"complete", "missing", "unreadable", "empty"}


def test_walk_shortfall(spark, data):
    crawl = Crawl(data)
    expected = []
    for leaf in crawl.leaves():
        ad_ids = guids(crawl.cards_of(leaf))
        n_ads = len(set(ad_ids))
        shortfall = None if leaf["hits"] == -1 else max(leaf["hits"] - n_ads, 0)
        expected.append(
            leaf
            | {"n_ads": n_ads, "n_repeats": len(ad_ids) - n_ads, "shortfall": shortfall}
        )
    assert_rows_equal(monitoring.walk_shortfall(spark, data), expected)


def test_detail_fetch_queue(spark, data):
    crawl = Crawl(data)
    assert_rows_equal(
        monitoring.detail_fetch_queue(spark, data), crawl.links(skipped=crawl.known)
    )


def test_failed_links_and_csv_report(spark, data, out):
    crawl = Crawl(data)
    expected = []
    for link in crawl.links(skipped=crawl.known):
        fetches = crawl.fetches.get((link["run_id"], link["ad_url"]), [])
        status = fetches[-1]["http_status"] if fetches else None
        reason = (
            {None: "no_answer", 200: "empty_page"}.get(status, "http_error")
            if fetches
            else "not_fetched"
        )
        if not (fetches and readable(fetches[-1])):
            failure = {
                "reason": reason,
                "http_status": status,
                "n_fetches": len(fetches),
            }
            expected.append(link | failure | {"link": link["ad_url"]})
    result = monitoring.failed_links(spark, data, out)
    assert_rows_equal(result, expected)
    assert_rows_equal(
        read_current_csv(spark, f"{out}/failed_links", result.schema.toDDL()), expected
    )


def test_retry_list_contains_retryable_links(spark, awkward, out):
    queue_df = monitoring.failed_link_retry_queue(spark, awkward, out)
    retryable_df = queue_df.filter("state = 'retry'").drop("state")
    assert not retryable_df.isEmpty()
    assert_rows_equal(
        read_current_csv(spark, f"{out}/retry_links", retryable_df.schema.toDDL()),
        collect_rows(retryable_df),
    )


def test_detail_fetch_waste(spark, data):
    crawl = Crawl(data)
    all_links, new_links = (
        group_rows(crawl.links(ids), "run_id", "ad_url") for ids in (set(), crawl.known)
    )
    classified = []
    for link, fetches in group_rows(crawl.details, "run_id", "url").items():
        for i, fetch in enumerate(fetches):
            if link not in new_links:
                purpose = "known_ad" if link in all_links else "no_card"
            else:
                purpose = "repeat" if any(map(readable, fetches[:i])) else "needed"
            classified.append(fetch | {"purpose": purpose})
    expected = [
        group[0]
        | {
            "n_fetches": len(group),
            "n_requests": sum(fetch["attempts"] for fetch in group),
        }
        | {"n_bytes": sum(len((fetch["html"] or "").encode()) for fetch in group)}
        for group in group_rows(classified, "run_id", "purpose").values()
    ]
    assert_rows_equal(monitoring.detail_fetch_waste(spark, data), expected)


def test_run_metrics(spark, data):
    crawl = Crawl(data)
    expected = []
    for (run_id,), fetches in group_rows(
        crawl.searches + crawl.details, "run_id"
    ).items():
        walks = [walk for walk in crawl.walks.values() if walk["run_id"] == run_id]
        cards = [card for walk in walks for card in walk["cards"]]
        searches = [fetch for fetch in crawl.searches if fetch["run_id"] == run_id]
        expected.append(
            {
                "run_id": run_id,
                "started_at": min(fetch["fetched_at"] for fetch in fetches),
                "ended_at": max(fetch["fetched_at"] for fetch in fetches),
                "n_probes": sum(map(brute_force.is_probe, searches)),
                "n_searches": len(walks),
                "n_cards": len(cards),
                "n_known": sum(card["guid"] in crawl.known for card in cards),
                "n_details": len(fetches) - len(searches),
                "n_unreadable": sum(not readable(fetch) for fetch in fetches),
                "n_exhausted": sum(fetch["http_status"] is None for fetch in fetches),
            }
        )
    assert_rows_equal(monitoring.run_metrics(spark, data), expected)


def test_card_price_changes(spark, data):
    def parse_prices(rows):
        matches = [
            (row, re.fullmatch(r"([0-9]{1,9})(\.0)?", row["price"] or ""))
            for row in rows
        ]
        return [row | {"price": int(match[1])} for row, match in matches if match]

    listings = sorted(
        parse_prices(data.rows("listings")),
        key=lambda row: (row["date_scraped"], row["price"]),
    )
    stored_prices = {
        row["record_id"]: row["price"]
        for row in listings
        if row["record_id"] is not None
    }
    cards = parse_prices(
        card for fetch in Crawl(data).searches for card in brute_force.cards(fetch)
    )
    latest_cards = {
        card["guid"]: card for card in sorted(cards, key=brute_force.card_order)
    }
    expected = [
        {
            "record_id": guid,
            "stored_price": stored_prices[guid],
            "card_price": card["price"],
        }
        | {
            "price_change": card["price"] - stored_prices[guid],
            "seen_at": card["fetched_at"],
        }
        for guid, card in latest_cards.items()
        if stored_prices.get(guid, card["price"]) != card["price"]
    ]
    assert_rows_equal(monitoring.card_price_changes(spark, data), expected)


def test_ad_turnover(spark, data, like_a_cluster):
    def get_sort_key(walk):
        times = [card["fetched_at"].timestamp() for card in walk["cards"]]
        return min(times, default=0), walk["run_id"]

    complete = [
        walk for walk in Crawl(data).walks.values() if walk["stop_reason"] == "complete"
    ]
    expected = []
    for walks in group_rows(sorted(complete, key=get_sort_key), "search_url").values():
        for previous, walk in zip([None, *walks], walks):
            ads, previous_ads = (
                set(guids(w["cards"] if w else [])) for w in (walk, previous)
            )
            expected.append(
                walk
                | {
                    "n_ads": len(ads),
                    "previous_run_id": previous and previous["run_id"],
                }
                | {"n_appeared": previous and len(ads - previous_ads)}
                | {"n_vanished": previous and len(previous_ads - ads)}
            )
    assert_rows_equal(monitoring.ad_turnover(spark, data), expected)
