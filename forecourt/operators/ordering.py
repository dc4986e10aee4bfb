"""Running totals, row numbers and lag/lead values for groups that are too large for one task.

A regular window sends each group to a single task. Here rows are range-partitioned into slices of
roughly equal size and windows run within each slice. Results for groups that span a partition
boundary are then combined using one summary row per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from forecourt.session import materialise

SLICE = "_slice"


@dataclass(frozen=True)
class Ordering:
    """Window operations grouped by non-null `keys` and sorted by `order`, which must not tie."""

    keys: Sequence[str]
    order: Sequence[str | Column]

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's range partition ID, materialised because the boundaries are sampled."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialise(partitioned.withColumn(SLICE, spark_partition_id()))

    def numbered(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the 1-based row number within each group as `output_column`."""
        totals = self.with_totals(self.sliced(df), lit(1))
        return totals.select(*df.columns, col("running_total").alias(output_column))

    def with_totals(self, sliced: DataFrame, weight: Column) -> DataFrame:
        """Add the `running_total` of `weight`, including the current row, and its `group_total`."""
        summaries = sliced.groupBy(*self.keys, SLICE).agg(F.sum(weight).alias("_part"))
        joined = self._stitch(
            sliced,
            summaries,
            _earlier=F.sum("_part").over(
                self._slices.rowsBetween(Window.unboundedPreceding, -1)
            ),
            _total=F.sum("_part").over(_unbounded_window(self._slices)),
        )
        local_running_total = F.sum(weight).over(
            self._rows.rowsBetween(Window.unboundedPreceding, 0)
        )
        return joined.select(
            *sliced.columns,
            (local_running_total + coalesce("_earlier", lit(0))).alias("running_total"),
            coalesce("_total", F.sum(weight).over(_unbounded_window(self._rows))).alias(
                "group_total"
            ),
        )

    def with_neighbours(self, sliced: DataFrame, *columns: str) -> DataFrame:
        """Add `previous` and `next` structs with the lag and lead of `columns` in each group."""
        value = struct(*columns)
        sort_key = struct(*self.order)
        summaries = sliced.groupBy(*self.keys, SLICE).agg(
            min_by(value, sort_key).alias("_first"),
            max_by(value, sort_key).alias("_last"),
        )
        joined = self._stitch(
            sliced,
            summaries,
            _before=lag("_last").over(self._slices),
            _after=lead("_first").over(self._slices),
        )
        return joined.select(
            *sliced.columns,
            coalesce(lag(value).over(self._rows), "_before").alias("previous"),
            coalesce(lead(value).over(self._rows), "_after").alias("next"),
        )

    @property
    def _rows(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    @property
    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def _stitch(
        self, sliced: DataFrame, parts: DataFrame, **cross_slice_columns: Column
    ) -> DataFrame:
        # Only a slice's first and last groups can span a boundary, so at most two rows per slice remain.
        spanning_groups = (
            parts.withColumns(
                {
                    **cross_slice_columns,
                    "_n_slices": count("*").over(_unbounded_window(self._slices)),
                }
            )
            .filter("_n_slices > 1")
            .select(*self.keys, SLICE, *cross_slice_columns)
        )
        return sliced.join(spanning_groups, [*self.keys, SLICE], "left")


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
