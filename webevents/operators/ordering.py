"""Ordered scans that stay parallel when keys are skewed.

A window partitioned by a key sorts all rows of that key in one task. These operators instead range-partition each key
into slices, scan the slices in parallel, and pass only one or two summary rows per slice through the per-key step.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    lead,
    least,
    lit,
    struct,
)

from webevents.functions.times import floor_to

SLICE_COLUMN = "slice"


def with_slice(df: DataFrame, order_column: str, slice_width: int) -> DataFrame:
    """Add ``slice``, the integer ``order_column`` rounded down to a multiple of ``slice_width``."""
    return df.withColumn(SLICE_COLUMN, floor_to(col(order_column), slice_width))


def with_next_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``next``, a struct of the ``order_by`` columns of the key's next row, or null for the key's last row.

    ``df`` must be sliced on the first ``order_by`` column and unique on ``keys`` plus ``order_by``.
    """
    next_row = lead(struct(*order_by))
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    scanned = df.withColumns(
        {
            "next": next_row.over(slice_window),
            "opens_slice": F.row_number().over(slice_window) == 1,
        }
    )
    is_last_in_slice = col("next").isNull()
    slice_end_rows = (
        scanned.filter(col("opens_slice") | is_last_in_slice)
        .withColumn(
            "bridge", next_row.over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(is_last_in_slice)
        .select(*df.columns, col("bridge").alias("next"))
    )
    return (
        scanned.filter(~is_last_in_slice)
        .drop("opens_slice")
        .unionByName(slice_end_rows)
    )


class RangeFrame(Enum):
    """The window frame of a running total within a key. Rows tied on the order column are always included together."""

    BEFORE = auto()
    UP_TO = auto()
    ONWARD = auto()
    WHOLE = auto()


@dataclass(frozen=True)
class Running:
    """A running total: how to aggregate values and how to merge two partial results, either of which may be null."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    value: Column | str
    reach: RangeFrame

    @classmethod
    def sum(cls, value: Column | str, frame: RangeFrame) -> "Running":
        return cls(
            F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0)), value, frame
        )

    @classmethod
    def max(cls, value: Column | str, frame: RangeFrame) -> "Running":
        return cls(F.max, greatest, value, frame)

    @classmethod
    def min(cls, value: Column | str, frame: RangeFrame) -> "Running":
        return cls(F.min, least, value, frame)

    def carry(self, slice_total: str, key_window: WindowSpec) -> Column:
        """Compute the partial aggregate carried into a slice from its key's per-slice totals."""
        if self.reach is not RangeFrame.WHOLE:
            key_window = self._ordered(key_window, SLICE_COLUMN).rowsBetween(
                Window.unboundedPreceding, -1
            )
        return self.aggregate(slice_total).over(key_window)

    def finish(
        self, carry_in: Column, slice_window: WindowSpec, order_column: str
    ) -> Column:
        """Compute a row's total by merging ``carry_in`` with the running aggregate within its slice."""
        if self.reach is RangeFrame.WHOLE:
            return carry_in
        frame_end = -1 if self.reach is RangeFrame.BEFORE else Window.currentRow
        frame = self._ordered(slice_window, order_column).rangeBetween(
            Window.unboundedPreceding, frame_end
        )
        return self.merge(carry_in, self.aggregate(self.value).over(frame))

    def _ordered(self, window: WindowSpec, column: str) -> WindowSpec:
        # Spark recomputes a shrinking frame for every row, so ONWARD uses a growing frame in descending order.
        return window.orderBy(
            desc(column) if self.reach is RangeFrame.ONWARD else asc(column)
        )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    slice_width: int,
    **totals: Running
) -> DataFrame:
    """Add one column per running total, ordered by the integer ``order_column``, in slices of ``slice_width``.

    Keys must not be null; wrap nullable keys in a struct. Without keys the totals run over the whole DataFrame.
    """
    df = with_slice(df, order_column, slice_width)
    carry_ins = (
        df.groupBy(*keys, SLICE_COLUMN)
        .agg(
            *(
                total.aggregate(total.value).alias(name)
                for name, total in totals.items()
            )
        )
        .withColumns(
            {
                name: total.carry(name, Window.partitionBy(*keys))
                for name, total in totals.items()
            }
        )
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN)
    return (
        df.join(carry_ins, [*keys, SLICE_COLUMN])
        .withColumns(
            {
                name: total.finish(col(name), slice_window, order_column)
                for name, total in totals.items()
            }
        )
        .drop(SLICE_COLUMN)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: Column | int,
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked in ``place``. A constant limit is also applied before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
