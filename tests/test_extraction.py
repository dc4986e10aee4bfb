"""Test the extraction jobs against a brute-force parse of the same pages."""

import json
import re
from collections import Counter
from urllib.parse import parse_qs

from forecourt.operators.search_pages import extract_cards
from forecourt.plans import extraction
from forecourt.schema import DOCUMENT_PATHS, RECORD_COLUMNS, RUN_COLUMNS, SECTION_LABELS
from forecourt.sources.outputs import read_current_table
from tests.support import brute_force
from tests.support import builders as build
from tests.support.brute_force import Crawl, group_rows
from tests.support.compare import assert_rows_equal, collect_rows


def summarise_fetch_times(fetches: list[dict]) -> dict:
    times = [fetch["fetched_at"] for fetch in fetches]
    return {"n_fetches": len(times), "first_seen": min(times), "last_seen": max(times)}


def test_hit_counts_and_facets(spark, data):
    expected = []
    for fetch in filter(brute_force.is_probe, Crawl(data).searches):
        path, query = fetch["url"].split("?")
        make, model, body = [*path.split("/")[4:], None, None, None][:3]
        params = {
            name: int(v) if v.isdigit() else v for name, (v,) in parse_qs(query).items()
        }
        expected.append(
            fetch
            | {
                "make_slug": make,
                "model_slug": model,
                "body_type": body and body.removeprefix("bt_"),
            }
            | {"year_from": params.get("fregfrom"), "year_to": params.get("fregto")}
            | {"gear": params.get("gear"), "hits": brute_force.hits(fetch)}
        )
    assert_rows_equal(extraction.search_hit_counts(spark, data), expected)


def test_result_cards(spark, data):
    expected = [
        card for fetch in Crawl(data).searches for card in brute_force.cards(fetch)
    ]
    assert_rows_equal(extraction.result_cards(spark, data), expected)


def test_validation_quarantines_invalid_pages(spark, data, out):
    expected = [
        page.fetch
        | {
            "status": page.status,
            "reason": page.status,
            "record_id": page.value("record_id") if page.status == "ok" else None,
            "raw_data_missing": (
                not brute_force.get_by_path(page.document, "vehicle.rawData")
                if page.has_json
                else None
            ),
        }
        for page in Crawl(data).pages
    ]
    assert {row["status"] for row in expected} == {
        "ok",
        "no_page",
        "no_json",
        "bad_json",
        "no_key",
    }
    assert_rows_equal(extraction.detail_page_validation(spark, data, out), expected)
    invalid_rows = [row for row in expected if row["status"] != "ok"]
    assert_rows_equal(read_current_table(spark, f"{out}/quarantine"), invalid_rows)


def test_document_fields_and_descriptions(spark, data):
    expected = [
        page.fetch | {column: page.text(column) for column in DOCUMENT_PATHS}
        for page in Crawl(data).pages
        if page.has_json
    ]
    assert_rows_equal(extraction.listing_json_fields(spark, data), expected)
    assert_rows_equal(extraction.description_text(spark, data), expected)


def test_section_pairs(spark, data):
    expected = [pair for page in Crawl(data).pages for pair in page.pairs]
    assert_rows_equal(extraction.section_pairs(spark, data), expected)


def test_section_fields(spark, data):
    expected = [pair for page in Crawl(data).pages for pair in page.fields.values()]
    assert_rows_equal(extraction.section_fields(spark, data), expected)


def test_equipment_features(spark, data):
    assert_rows_equal(
        extraction.equipment_features(spark, data), Crawl(data).features()
    )


def test_merged_records(spark, data):
    crawl = Crawl(data)
    expected = [
        page.merged(card) for card, page in crawl.with_usable_page(crawl.links())
    ]
    assert_rows_equal(extraction.merged_records(spark, data), expected)


def test_field_provenance(spark, data):
    crawl = Crawl(data)
    ads = crawl.with_usable_page(crawl.links())
    expected = []
    for column in set(RECORD_COLUMNS) - set(RUN_COLUMNS):
        source_counts = Counter(page.choose(column, card)[0] for card, page in ads)
        expected.append(
            {
                f"from_{source}": source_counts[source]
                for source in ("document", "card", "section")
            }
            | {"column_name": column, "n_unfilled": source_counts[None]}
            | {"n_zero_or_false": sum(page.is_passed_over(column) for _, page in ads)}
        )
    assert_rows_equal(extraction.field_provenance(spark, data), expected)


def test_source_conflicts(spark, data):
    crawl = Crawl(data)
    expected = []
    for card, page in crawl.with_usable_page(crawl.links()):
        for column in (
            "record_id",
            "make_orig",
            "model_orig",
            "price",
            "mileage",
            "kw",
            "hp",
        ):
            source, document_value = page.choose(column, card)
            card_value = card.get(column, card["guid"])
            if source == "document" and card_value not in (None, "", "None", "null"):
                if document_value.lower() != card_value.lower():
                    values = {
                        "document_value": document_value,
                        "card_value": card_value,
                    }
                    expected.append(card | values | {"column_name": column})
    assert_rows_equal(extraction.source_conflicts(spark, data), expected)


def test_unmapped_labels(spark, data):
    unmapped = [
        pair
        for page in Crawl(data).pages
        for pair in page.pairs
        if pair["section"] != "equipment-section"
        and pair["label"] not in (*SECTION_LABELS, *RECORD_COLUMNS)
    ]
    expected = []
    for pairs in group_rows(unmapped, "section", "label").values():
        value_counts = Counter(sorted(pair["value"] for pair in pairs))
        expected.append(
            pairs[0]
            | summarise_fetch_times(pairs)
            | {
                "n_values": len(value_counts),
                "top_value": max(value_counts, key=value_counts.get),
            }
        )
    assert_rows_equal(extraction.unmapped_labels(spark, data), expected)


def test_json_path_profile(spark, data):
    type_by_first_char = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }

    def visit(path, value):
        yield path, type_by_first_char.get(json.dumps(value)[0], "number")
        for key, child in value.items() if isinstance(value, dict) else []:
            yield from visit(f"{path}.{key}", child)
        for child in value if isinstance(value, list) else []:
            yield from visit(f"{path}[]", child)

    path_rows = [
        page.fetch | {"path": path[1:], "json_type": json_type}
        for page in Crawl(data).pages
        for path, json_type in set(visit("", page.document))
        if path.startswith(".")
    ]
    expected = [
        group[0] | summarise_fetch_times(group)
        for group in group_rows(path_rows, "path", "json_type").values()
    ]
    assert_rows_equal(extraction.json_path_profile(spark, data), expected)


def test_preserves_number_formatting_and_handles_malformed_pages(spark, folder):
    # All four pages are synthetic worst cases for the JSON and HTML parsers.
    vehicle = {
        "gears": "<1.50>",
        "weight": "<1e3>",
        "cylinders": "<-0>",
        "make": "half \ud83d",
    }
    number_formats_page = re.sub(
        '"<(.*?)>"', r"\1", build.detail_page({"id": "a", "vehicle": vehicle})
    )
    oversized_entity_page = build.detail_page(
        {"id": "b", "description": f"&#{'9' * 5000};"}
    )
    pages = [
        number_formats_page,
        oversized_entity_page,
        build.data_script("[" * 100_000),
        "<a x='" + "<a " * 50_000,
    ]
    crawl = folder(
        detail_pages=build.fetch_log(*[build.fetch("url", page) for page in pages])
    )

    first_row, _ = collect_rows(
        extraction.listing_json_fields(spark, crawl).orderBy("fetch_id")
    )
    assert [first_row[name] for name in ("gears", "weight", "cylinders_number")] == [
        "1.50",
        "1e3",
        "-0",
    ]
    assert first_row["make_orig"] == "half \N{REPLACEMENT CHARACTER}"
    descriptions = [
        {"fetch_id": 1, "description": None},
        {"fetch_id": 2, "description": "\N{REPLACEMENT CHARACTER}"},
    ]
    assert_rows_equal(extraction.description_text(spark, crawl), descriptions)


def test_keep_zeros_preserves_zero_and_false_values(spark, folder):
    document = {
        "id": "a",
        "prices": {"public": {"priceRaw": 0}},
        "seller": {"isDealer": False},
    }
    crawl = folder(
        search_pages=build.fetch_log(
            build.fetch(f"{build.FEED_URL}&page=1", build.card("a", price="5"))
        ),
        detail_pages=build.fetch_log(
            build.fetch(f"{build.BASE_URL}/offers/a", build.detail_page(document))
        ),
    )
    for keep_zeros, price, is_dealer in [(False, "5", None), (True, "0", "False")]:
        records = extraction.merged_records(spark, crawl, keep_zeros=keep_zeros)
        assert_rows_equal(
            records.select("price", "seller_isdealer"),
            [{"price": price, "seller_isdealer": is_dealer}],
        )


def test_extracts_cards_from_non_utf8_page(spark):
    page = "<article data-guid=a><h2>Citro\N{LATIN SMALL LETTER E WITH DIAERESIS}n</h2></article>"
    fetches = spark.sql(
        "SELECT 1L fetch_id, 1L run_id, now() fetched_at, 200 http_status, string(:page) html",
        args={"page": page.encode("latin-1")},
    )
    cards = extract_cards(fetches).select("guid", "ad_title")
    assert_rows_equal(
        cards, [{"guid": "a", "ad_title": "Citro\N{REPLACEMENT CHARACTER}n"}]
    )
