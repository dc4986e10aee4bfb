"""Tests for running jobs and loads through the CLI."""

import json

import pytest

from forecourt.catalog import get_all_jobs
from forecourt.cli import main
from forecourt.plans.staging import csv_staging_export
from forecourt.sources.warehouse import Warehouse
from tests.support import builders as build
from tests.support.compare import assert_rows_equal


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == get_all_jobs().keys()


def test_run_accepts_site_settings_and_job_parameters(spark, folder, out, capsys):
    data = folder(offers=[build.offer(1), build.offer(2)])
    limit_args = [
        "--set",
        "first_limit=0",
        "--set",
        "last_limit=0",
        "--site",
        "hit_limit=1",
    ]
    main(["run", "price_bands", "--data", data, "--out", out, *limit_args])
    output_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert_rows_equal(
        output_df,
        [{"price_from": 0, "price_to": None, "n_offers": 2, "over_limit": True}],
    )


@pytest.mark.parametrize("option", ["--set", "--site"])
def test_rejects_unknown_settings_and_parameters(option):
    with pytest.raises(SystemExit, match="has no .* colour"):
        main(
            ["run", "price_bands", "--data", "in", "--out", "out", option, "colour=red"]
        )


@pytest.mark.parametrize("command", [["daily-load", "--year=2024"], ["feed-load"]])
def test_load_creates_target_table(spark, folder, out, capsys, command):
    search_url = build.make_search_url("alva", "one")
    page = build.search_page(1, [build.card("a")])
    urls = [search_url, f"{search_url}&page=1", f"{build.FEED_URL}&page=1"]
    detail = build.fetch(f"{build.BASE_URL}/offers/a", build.detail_page({"id": "a"}))
    data = folder(
        taxonomy=build.sheet(("Alva", "One", "All")),
        search_pages=build.fetch_log(*[build.fetch(url, page) for url in urls]),
        detail_pages=build.fetch_log(detail),
    )
    target = f"{out}-elsewhere"
    main(
        [
            *command,
            "--data",
            data,
            "--out",
            out,
            "--target",
            target,
            "--site",
            "source=trial",
        ]
    )
    assert json.loads(capsys.readouterr().out)["n_written"] == 1
    target_df = Warehouse(spark, target).read().select("record_id", "source")
    assert_rows_equal(target_df, [{"record_id": "a", "source": "trial"}])


def test_csv_load_ingests_local_files(spark, tmp_path, out, capsys):
    (tmp_path / "a.csv").write_bytes(b'record_id,description\r\n007,"two\r\nlines"\r\n')
    (tmp_path / "b.csv").write_bytes(b"description,record_id\nother order,8\nshort\n")
    args = [
        "csv-load",
        "--files",
        f"{tmp_path}/*.csv",
        "--target",
        f"{out}/ads",
        "--out",
        out,
    ]
    main(args)
    assert_rows_equal(
        Warehouse(spark, f"{out}/ads").read().select("record_id", "description"),
        [
            {"record_id": "007", "description": "two\r\nlines"},
            {"record_id": "8", "description": "other order"},
        ],
    )
    main(args)
    main([*args, "--keep-known"])
    reports = map(json.loads, capsys.readouterr().out.splitlines())
    assert [report["n_written"] for report in reports] == [2, 0, 2]


def test_csv_load_reads_only_latest_export_version(spark, folder, out, capsys):
    for ids in ("abc", "ab"):
        rows = [build.listing(record_id, make_orig="A & B") for record_id in ids]
        csv_staging_export(spark, folder(listings=rows), f"{out}/export")
    for path in (f"{out}/export/staging", f"{out}/export/staging/*", f"{out}/export"):
        main(
            [
                "csv-load",
                "--keep-known",
                "--files",
                path,
                "--target",
                f"{out}/ads",
                "--out",
                out,
            ]
        )
        assert json.loads(capsys.readouterr().out)["n_written"] == 2


def test_daily_load_plans_for_the_given_year(spark, folder, out, capsys):
    url = build.make_search_url("alva", "one", 2026)
    page = build.search_page(1, [build.card("a")])
    detail = build.fetch(f"{build.BASE_URL}/offers/a", build.detail_page({"id": "a"}))
    data = folder(
        taxonomy=build.sheet(("Alva", "One", "All")),
        search_pages=build.fetch_log(
            *[build.fetch(url + suffix, page) for suffix in ("", "&page=1")]
        ),
        detail_pages=build.fetch_log(detail),
    )
    with pytest.raises(SystemExit):
        main(["daily-load", "--data", data, "--out", out])
    for year, expected in [("2024", (1, 0)), ("2026", (0, 1))]:
        main(["daily-load", "--data", data, "--out", out, "--year", year])
        counts = json.loads(capsys.readouterr().out)
        assert (counts["n_unprobed_models"], counts["n_written"]) == expected


def test_detail_stream_appends_to_configured_target(spark, folder, out):
    data = folder(
        detail_pages=build.fetch_log(build.fetch("a", build.detail_page({"id": "a"})))
    )
    main(
        [
            "run",
            "stream_detail_ingest",
            "--data",
            data,
            "--out",
            out,
            f"--set=target={out}/ads",
        ]
    )
    assert_rows_equal(Warehouse(spark, f"{out}/ads").known_ids(), [{"record_id": "a"}])
