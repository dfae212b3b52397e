"""Ranking, running totals and lead values over groups that may be too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from ebbtide.sources.storage import materialize_as_parquet

Order = Sequence[Column | str]

_SLICE = "_slice"
_CARRY = "_carry"


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark's window group limit keeps only ``n`` rows per group in each input partition before the
    shuffle, so any group size is safe. If ``n`` exceeds the threshold for that optimization, the
    groups are range-partitioned into slices instead.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            position_col,
            row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        ranked = number_rows(df, keys, order_by, position_col)
    return ranked.where(col(position_col) <= n).withColumn(
        position_col, col(position_col).cast("int")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Order, position_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers per group, or globally if ``keys`` is empty."""
    return (
        OrderedGroups.slice_all(df, keys, order_by)
        .running_totals({position_col: lit(1)})
        .rows()
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions for groups that are too large for a single task.

    A regular window sends each group to one task. This class range-partitions large groups into
    slices of consecutive rows, evaluates the window per slice, and adjusts the results with carry
    values from the other slices. Each range boundary splits at most one group, so the carry table
    has at most two rows per shuffle partition and can always be broadcast.

    Rows with equal sort keys may fall on either side of a boundary, in arbitrary order.
    """

    _keys: Sequence[str]
    _order: Order
    # Groups that fit in one task go in _whole; range-partitioned groups go in _sliced.
    _whole: DataFrame | None
    _sliced: DataFrame | None
    _slices_are_placed: bool = False

    @classmethod
    def slice_all(
        cls, df: DataFrame, keys: Sequence[str], order_by: Order
    ) -> "OrderedGroups":
        """Slice every group. Suited to a few large groups, such as scores per model."""
        return cls(keys, order_by, None, _assign_range_slices(df, keys, order_by))

    @classmethod
    def slice_hot(
        cls, df: DataFrame, keys: Sequence[str], order_by: Order, is_hot: Column | None
    ) -> "OrderedGroups":
        """Slice only the groups with hot keys; the many small groups use a regular window."""
        if is_hot is None:
            return cls(keys, order_by, df, None)
        return cls(
            keys,
            order_by,
            df.where(~is_hot),
            _assign_range_slices(df.where(is_hot), keys, order_by),
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        parts = (
            part.drop(_SLICE)
            for part in (self._whole, self._sliced)
            if part is not None
        )
        return reduce(DataFrame.unionByName, parts)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows used by subsequent operations."""
        unsliced, sliced = (
            None if part is None else part.where(condition)
            for part in (self._whole, self._sliced)
        )
        return replace(self, _whole=unsliced, _sliced=sliced)

    def running_totals(
        self, amounts: Mapping[str, Column], with_group_totals: bool = False
    ) -> "OrderedGroups":
        """Add a running total of each amount, including the current row. Amounts must be non-null.

        ``with_group_totals`` also adds ``total_<name>``, the sum over the whole group.
        """
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        total_cols = (
            {f"total_{name}": name for name in amounts} if with_group_totals else {}
        )

        def build_sum_columns(window: WindowSpec) -> dict[str, Column]:
            running_frame = window.rowsBetween(start, 0)
            full_frame = window.rowsBetween(start, end)
            return {
                **{
                    name: F.sum(amount).over(running_frame)
                    for name, amount in amounts.items()
                },
                **{
                    total: F.sum(amounts[name]).over(full_frame)
                    for total, name in total_cols.items()
                },
            }

        def compute_slice_offsets(sliced: DataFrame, window: WindowSpec) -> DataFrame:
            preceding_frame = window.rowsBetween(start, -1)
            full_frame = window.rowsBetween(start, end)
            carry = struct(
                *(F.sum(name).over(preceding_frame).alias(name) for name in amounts),
                *(
                    (F.sum(name).over(full_frame) - col(name)).alias(total)
                    for total, name in total_cols.items()
                ),
            )
            return (
                sliced.groupBy(*self._keys, _SLICE)
                .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
                .withColumn(_CARRY, when(count("*").over(full_frame) > 1, carry))
            )

        return self._add(
            build_sum_columns,
            compute_slice_offsets,
            lambda local, offset: local + zeroifnull(offset),
        )

    def with_next(self, name: str, columns: Sequence[str]) -> "OrderedGroups":
        """Add a struct of ``columns`` from the next row in the group, or null for the last row."""
        value = struct(*columns)

        def build_lead_column(window: WindowSpec) -> dict[str, Column]:
            return {name: lead(value).over(window)}

        def get_next_slice_first_row(
            sliced: DataFrame, window: WindowSpec
        ) -> DataFrame:
            first_rows = first_per_group(
                sliced, [*self._keys, _SLICE], self._order, 1, "_row"
            )
            return first_rows.withColumn(
                _CARRY, lead(struct(value.alias(name))).over(window)
            )

        return self._add(build_lead_column, get_next_slice_first_row, coalesce)

    def _add(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        build_carry: Callable[[DataFrame, WindowSpec], DataFrame],
        merge: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        """Add window columns, using ``merge`` to combine per-slice results with carry values."""
        group_window = Window.partitionBy(*self._keys)
        unsliced, sliced = self._whole, self._sliced
        if unsliced is not None:
            unsliced = unsliced.withColumns(
                build_columns(group_window.orderBy(*self._order))
            )
        if sliced is not None:
            # Struct equality treats null fields as equal, which makes the join key null-safe.
            slice_key = struct(*self._keys, _SLICE)
            carry_df = build_carry(sliced, group_window.orderBy(_SLICE)).dropna(
                subset=_CARRY
            )
            carry_df = broadcast(carry_df.select(slice_key.alias("_slice_key"), _CARRY))
            local_cols = build_columns(
                Window.partitionBy(*self._keys, _SLICE).orderBy(*self._order)
            )
            sliced = (
                (sliced if self._slices_are_placed else _repartition_by_slice(sliced))
                .join(carry_df, slice_key == col("_slice_key"), "left")
                .withColumns(
                    {
                        name: merge(local_cols[name], col(_CARRY)[name])
                        for name in local_cols
                    }
                )
                .drop("_slice_key", _CARRY)
            )
        return replace(self, _whole=unsliced, _sliced=sliced, _slices_are_placed=True)


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition rows into evenly sized slices and materialize them for stable slice ids.

    Spark resamples range boundaries for each query, so the ids would otherwise change.
    The input partition id is the last sort key, so even runs of identical rows can be split.
    """
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *keys, *order_by, "_origin"
    )
    return materialize_as_parquet(
        partitioned.drop("_origin").withColumn(_SLICE, spark_partition_id())
    )


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Partition directly by slice id, since hashing would send several slices to the same task."""
    n_partitions = int(sliced.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sliced.repartitionById(n_partitions, _SLICE)
