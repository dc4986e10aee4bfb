"""Tests that CSV parsing matches Python's csv module and that staged loads are idempotent."""

import csv
import io
from collections import Counter
from pathlib import Path
from random import Random

from forecourt.plans import staging
from forecourt.schema import RECORD_COLUMNS
from forecourt.sources.outputs import current_version_path, read_current_table
from forecourt.sources.warehouse import Warehouse
from tests.support import builders as build
from tests.support.brute_force import group_rows
from tests.support.compare import assert_rows_equal, collect_rows

csv.field_size_limit(2**30)


def parse_staged_file(file: dict) -> tuple[list[str] | None, list[dict]]:
    """Return the header and the records, each with a rejection `reason` (None if valid)."""
    # The appended sentinel line parses as its own record unless the file ends inside quotes.
    *rows, last_row = filter(
        None, csv.reader(io.StringIO(file["csv_text"] + "\nEND", newline=""))
    )
    rows += [] if last_row == ["END"] else [last_row]
    records = []
    for record_no, fields in enumerate(rows[1:], 1):
        raw_values = dict(reversed(list(zip(rows[0], fields))))
        values = {
            name: (
                None
                if raw_values.get(name) in ("", "None", "nan")
                else raw_values.get(name)
            )
            for name in RECORD_COLUMNS
        }
        violations = {
            "cut_off": fields is last_row,
            "field_count": len(fields) != len(rows[0]),
            "no_key": not values["record_id"],
        }
        reason = next(
            (violation for violation, applies in violations.items() if applies), None
        )
        records.append(file | values | {"record_no": record_no, "reason": reason})
    return rows[0] if rows else None, records


def read_records_in_arrival_order(dataset) -> list[list[dict]]:
    files = sorted(
        dataset.rows("staged_files"),
        key=lambda file: (file["written_at"], file["file_id"]),
    )
    return [parse_staged_file(file)[1] for file in files]


def check_validation(spark, dataset):
    expected = []
    for file in dataset.rows("staged_files"):
        header, records = parse_staged_file(file)
        reason_counts = Counter(record["reason"] for record in records)
        n_good = len(
            {record["record_id"] for record in records if not record["reason"]}
        )
        if header is None:
            header_state = "empty"
        elif sorted(header) == sorted(RECORD_COLUMNS):
            header_state = "exact" if tuple(header) == RECORD_COLUMNS else "reordered"
        else:
            header_state = "different"
        expected.append(
            {
                "file_id": file["file_id"],
                "header_state": header_state,
                "n_missing_columns": len(
                    set(RECORD_COLUMNS) - set(header or RECORD_COLUMNS)
                ),
                "n_extra_columns": sum(
                    name not in RECORD_COLUMNS for name in header or []
                ),
                "n_records": len(records),
                "n_malformed": reason_counts["cut_off"] + reason_counts["field_count"],
                "n_no_key": reason_counts["no_key"],
                "n_repeated": reason_counts[None] - n_good,
                "n_good": n_good,
            }
        )
    assert_rows_equal(staging.staged_file_validation(spark, dataset), expected)


def check_distinct_load(spark, dataset):
    valid_records = [
        record
        for records in read_records_in_arrival_order(dataset)
        for record in records
        if not record["reason"]
    ]
    expected = [
        group[0] for group in group_rows(valid_records, "file_id", "record_id").values()
    ]
    assert_rows_equal(staging.csv_load_distinct(spark, dataset), expected)


def test_file_validation(spark, data):
    check_validation(spark, data)


def test_distinct_load(spark, data):
    check_distinct_load(spark, data)


def test_parsing_matches_csv_module_on_random_input(spark, folder):
    rng = Random(7)
    csv_texts = [
        "record_id,price\n" + "".join(rng.choices('aab,,"""\r\n\n\\ $1', k=40))
        for _ in range(1500)
    ]
    csv_texts.append('record_id,price\nlong,"' + 'say ""hi"",\n' * 100_000 + '"')
    files = [
        {"file_id": n, "written_at": build.at(0), "csv_text": text}
        for n, text in enumerate(csv_texts)
    ]
    fuzz_dataset = folder(staged_files=files)
    check_validation(spark, fuzz_dataset)
    check_distinct_load(spark, fuzz_dataset)


def test_incremental_load_skips_existing_records_and_is_idempotent(spark, data, out):
    known_ids = {row["record_id"] for row in data.rows("listings")}
    records_per_file = read_records_in_arrival_order(data)
    expected = []
    for records in records_per_file:
        loaded_ids = known_ids | {record["record_id"] for record in expected}
        expected += [
            record
            for record in records
            if not record["reason"] and record["record_id"] not in loaded_ids
        ]
    assert_rows_equal(staging.csv_load_only_new(spark, data, out), expected)

    all_records = [record for records in records_per_file for record in records]
    quarantine_df = read_current_table(spark, f"{out}/quarantine").select(
        "file_id", "record_no", "reason"
    )
    assert_rows_equal(
        quarantine_df, [record for record in all_records if record["reason"]]
    )
    n_known = sum(
        not record["reason"] and record["record_id"] in known_ids
        for record in all_records
    )
    assert read_current_table(spark, f"{out}/counts").first().n_known_records == n_known

    assert staging.csv_load_only_new(spark, data, out).isEmpty()
    assert_rows_equal(
        Warehouse(spark, f"{out}/warehouse").read(), data.rows("listings") + expected
    )


def test_export_is_lossless_and_overwrites_previous_output(spark, data, out):
    expected = [
        {name: value or None for name, value in row.items()}
        for row in data.rows("listings")
    ]
    staging.csv_staging_export(spark, data, out)
    assert_rows_equal(staging.csv_staging_export(spark, data, out), expected)

    partition_dirs = list(
        Path(current_version_path(spark, f"{out}/staging")).glob("make=*")
    )
    assert len(partition_dirs) == len(
        {(row["make_orig"] or "").lower() for row in expected}
    )
    with next(partition_dirs[0].glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        header, *records = csv.reader(file)
    assert tuple(header) == RECORD_COLUMNS
    assert {len(record) for record in records} == {60}


def test_export_handles_random_text_and_special_partition_values(spark, folder):
    rng = Random(3)

    def generate_random_text() -> str:
        return "".join(rng.choices('a,""\r\n\\ \t#\0é', k=rng.randint(1, 6)))

    makes = [
        "..",
        "_hidden",
        "a=b",
        "x" * 400,
        "x" * 401,
        "*",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    rows = [
        dict.fromkeys(RECORD_COLUMNS)
        | build.listing(
            generate_random_text(),
            date_scraped=generate_random_text(),
            seller_companyname=generate_random_text(),
            make_orig=rng.choice(makes),
        )
        for _ in range(2000)
    ]
    assert_rows_equal(staging.csv_staging_export(spark, folder(listings=rows)), rows)


def test_typed_records_are_loaded_as_strings(spark, data, out):
    skipped_ids = {row["record_id"] for row in data.rows("listings")} | {
        None,
        "",
        "None",
        "nan",
    }
    staged_rows = sorted(data.rows("staged_records"), key=lambda row: row["row_id"])
    expected = []
    for (record_id,), (row, *_) in group_rows(staged_rows, "record_id").items():
        if record_id not in skipped_ids:
            row = build.listing(record_id, date_scraped=row["scraped_at"].date()) | row
            if row["kw"] is not None and row["kw"].is_integer():
                row["kw"] = int(row["kw"])
            string_values = {name: str(row.get(name)) for name in RECORD_COLUMNS}
            expected.append(
                {
                    name: None if value in ("None", "nan") else value
                    for name, value in string_values.items()
                }
            )
    assert_rows_equal(staging.staged_record_load(spark, data, out), expected)
    assert staging.staged_record_load(spark, data, out).isEmpty()


def test_rows_without_a_key_are_quarantined(spark, awkward, out):
    staging.keep_first_per_batch(spark, awkward, out)
    missing_key_query = """
        SELECT DISTINCT row_id FROM staged_records
        WHERE coalesce(record_id, '') IN ('', 'None', 'nan')
    """
    assert_rows_equal(
        read_current_table(spark, f"{out}/quarantine").select("row_id"),
        awkward.query(missing_key_query),
    )


def test_listing_upsert_is_idempotent(spark, awkward, out):
    first_run_rows = collect_rows(staging.listing_upsert(spark, awkward, out))
    assert {row["action"] for row in first_run_rows} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert_rows_equal(
        staging.listing_upsert(spark, awkward, out),
        [row | {"action": "unchanged"} for row in first_run_rows],
    )
