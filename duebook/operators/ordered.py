"""Running totals and lag/lead lookups for groups of any size.

A plain window processes each group in one task. Here the rows are range-partitioned into blocks of similar size,
the window runs within each block, and one summary row per block and group carries values across block boundaries.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.sinks.scratch import stage

BLOCK_COLUMN = "_block"

Measures = Mapping[str, Column] | None

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_CUMULATIVE_ROWS = (Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class GroupOrdering:
    """An ordering that groups rows by ``within`` and sorts them ascending on ``by``, which must be unique per group."""

    within: tuple[str, ...]
    by: tuple[str, ...]

    def cut(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add a block ID. Spark samples the boundaries, so staging keeps them stable.

        The result may be filtered and scanned any number of times.
        """
        return stage(
            df.repartitionByRange(*self.within, *self.by).withColumn(
                BLOCK_COLUMN, F.spark_partition_id()
            )
        )

    def scan(
        self,
        blocks: DataFrame,
        running: Measures = None,
        overall: Measures = None,
        previous: Measures = None,
        following: Measures = None,
    ) -> DataFrame:
        """Add window columns to the output of :meth:`cut`. Each mapping's keys are the output column names.

        Args:
            running: Cumulative sums of non-null values, from the group's first row through the current row.
            overall: Sums over the whole group.
            previous: The nearest non-null value before the current row.
            following: The nearest non-null value after the current row.
        """
        sort_key = F.struct(*self.by)
        # The first three windows run over the block summaries; the other two run within a block.
        group_window = Window.partitionBy(*self.within)
        preceding_blocks = group_window.orderBy(BLOCK_COLUMN).rowsBetween(
            *_PRECEDING_ROWS
        )
        following_blocks = group_window.orderBy(F.desc(BLOCK_COLUMN)).rowsBetween(
            *_PRECEDING_ROWS
        )
        asc_window = Window.partitionBy(BLOCK_COLUMN, *self.within).orderBy(*self.by)
        desc_window = Window.partitionBy(BLOCK_COLUMN, *self.within).orderBy(
            *map(F.desc, self.by)
        )

        summary_exprs = {}
        carry_exprs = {}
        output_exprs = {}
        for name, value in (running or {}).items():
            summary_exprs[name] = F.sum(value)
            carry_exprs[name] = F.sum(name).over(preceding_blocks)
            output_exprs[name] = F.sum(value).over(
                asc_window.rowsBetween(*_CUMULATIVE_ROWS)
            ) + F.coalesce(name, F.lit(0))
        for name, value in (overall or {}).items():
            summary_exprs[name] = F.sum(value)
            carry_exprs[name] = F.sum(name).over(group_window)
        for name, value in (previous or {}).items():
            summary_exprs[name] = F.max_by(value, F.when(value.isNotNull(), sort_key))
            carry_exprs[name] = F.last(name, ignorenulls=True).over(preceding_blocks)
            output_exprs[name] = F.coalesce(
                F.last(value, ignorenulls=True).over(
                    asc_window.rowsBetween(*_PRECEDING_ROWS)
                ),
                name,
            )
        for name, value in (following or {}).items():
            summary_exprs[name] = F.min_by(value, F.when(value.isNotNull(), sort_key))
            carry_exprs[name] = F.last(name, ignorenulls=True).over(following_blocks)
            output_exprs[name] = F.coalesce(
                F.last(value, ignorenulls=True).over(
                    desc_window.rowsBetween(*_PRECEDING_ROWS)
                ),
                name,
            )

        # Only groups that cross a block boundary have values to carry over, so few rows remain.
        # Staging gives Spark an accurate size, so it can broadcast them instead of shuffling the blocks.
        key_aliases = {name: f"_carry_{name}" for name in (BLOCK_COLUMN, *self.within)}
        carry_values = (
            blocks.groupBy(*key_aliases)
            .agg(*(value.alias(name) for name, value in summary_exprs.items()))
            .withColumns(carry_exprs)
            .dropna(how="all", subset=list(carry_exprs))
            .withColumnsRenamed(key_aliases)
        )
        join_conditions = [
            F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
        ]
        return (
            blocks.join(stage(carry_values), join_conditions, "left")
            .drop(*key_aliases.values())
            .withColumns(output_exprs)
        )
