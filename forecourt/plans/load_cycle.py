"""Run all loads sequentially into one warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.plans import crawl_load, staging
from forecourt.plans.warehouse_upkeep import empty_column_audit, warehouse_extract
from forecourt.settings import DEFAULT_SHEET, Sheet
from forecourt.sources import outputs
from forecourt.sources.storage import output_folder
from forecourt.sources.tables import read_table, table_path
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.detail_ingest import stream_detail_ingest

_OUTPUT_COLUMNS = "record_id date_scraped ad_url ad_title make_orig model_orig price mileage kw".split()


def warehouse_load_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str | None = None,
    sheet: Sheet = DEFAULT_SHEET,
) -> DataFrame:
    """Run the CSV, staged, daily, feed and stream loads into one warehouse, then audit it.

    A new `target` is initialised as a copy of `listings`. By default it is created in `out_dir`,
    which can then be used as a data folder. Each load sees the rows appended by earlier loads, and
    the crawl year is `sheet.current_year`. Returns every warehouse row with the load that appended
    it. Writes `audit`, `counts` and a report folder per load.
    """
    out_dir = output_folder(spark, out_dir, "warehouse_load_cycle")
    target = target or table_path(out_dir, "listings")
    warehouse = Warehouse.copy_of(read_table(spark, data_dir, "listings"), target)
    loads = {
        "csv": (staging.csv_load_only_new, {}),
        "staged": (staging.staged_record_load, {}),
        "daily": (crawl_load.daily_listing_load, {"sheet": sheet}),
        "feed": (crawl_load.newest_first_load, {}),
        "stream": (stream_detail_ingest, {}),
    }

    counts = {"listings": warehouse.read().count()}
    lineage_dfs = []
    for label, (load_fn, load_kwargs) in loads.items():
        job_name = load_fn.__name__
        n_before = warehouse.appended_by(label).count()
        load_fn(spark, data_dir, f"{out_dir}/{job_name}", target=target, **load_kwargs)
        appended = warehouse.appended_by(label)
        counts[job_name] = appended.count() - n_before
        lineage_dfs.append(
            appended.select("record_id", lit(job_name).alias("loaded_by"))
        )

    audit = empty_column_audit(spark, data_dir, target=target)
    n_rows = outputs.overwrite_table(audit, f"{out_dir}/audit").first()["n_rows"]
    if sum(counts.values()) != n_rows:
        raise RuntimeError(f"old and appended rows do not add up to {n_rows}: {counts}")
    outputs.report_metrics(spark, f"{out_dir}/counts", counts)

    records = warehouse_extract(spark, data_dir, columns=_OUTPUT_COLUMNS, target=target)
    new_ids = reduce(lambda acc, df: acc.union(df), lineage_dfs).distinct()
    records_with_lineage = records.join(new_ids, "record_id", "left")
    return records_with_lineage.selectExpr(
        "coalesce(loaded_by, 'listings') AS loaded_by", *_OUTPUT_COLUMNS
    )
