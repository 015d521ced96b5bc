"""Per-district outlier removal using interquartile range (IQR) fences, applied column by column.

Each column's quartiles are computed from the rows that passed the preceding rules. Fitting produces
one small row of bounds per district, so applying them is a lookup join in both batch and streaming.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, percentile_approx

from hearthmark.operators.joins import LookupTable
from hearthmark.operators.quantiles import SKETCH_ACCURACY, ValueCounts
from hearthmark.session import run_concurrently, task_rows
from hearthmark.sources.scratch import checkpointed

GROUP = "district"
# Quartiles are unreliable on small samples, so districts below this size get no fences.
MIN_GROUP_ROWS = 20

_QUARTILE_PROBABILITIES = [0.25, 0.75]


@dataclass(frozen=True)
class FenceRule:
    """A rule that keeps values within ``weight`` IQRs of the quartiles, or within ``fixed`` bounds."""

    column: str
    weight: float = 1.5
    fixed: tuple[int, int] | None = None

    @property
    def quartiles(self) -> tuple[str, ...]:
        """Names of this rule's Q1 and Q3 columns; empty for fixed bounds."""
        return () if self.fixed else (f"{self.column}_q1", f"{self.column}_q3")

    @property
    def bounds(self) -> tuple[str, str]:
        """SQL expressions for the lower and upper bounds, fixed or derived from ``quartiles``."""
        if self.fixed:
            return f"{self.fixed[0]}D", f"{self.fixed[1]}D"
        q1, q3 = self.quartiles
        margin = f"{self.weight}D * ({q3} - {q1})"
        return f"{q1} - {margin}", f"{q3} + {margin}"

    @property
    def stored_bounds(self) -> tuple[str, str]:
        """Names of the columns that store the fitted lower and upper bounds."""
        return f"{self.column}_lower", f"{self.column}_upper"

    def within(self, bounds: tuple[str, str]) -> str:
        """Return a SQL predicate for values within ``bounds``; false for null values or bounds."""
        return (
            f"({self.column} >= {bounds[0]} AND {self.column} <= {bounds[1]}) IS TRUE"
        )


# Rules are applied in order: the least variable columns first and price last.
LISTING_FENCE_RULES = (
    FenceRule("living_room_count", fixed=(0, 2)),
    FenceRule("bathroom_count", weight=0.9),
    FenceRule("room_count"),
    FenceRule("floor_number"),
    FenceRule("total_floors"),
    FenceRule("building_age", weight=1.0),
    FenceRule("net_area"),
    FenceRule("gross_area"),
    FenceRule("house_price"),
)


@dataclass(frozen=True)
class DistrictFences:
    """Fitted fences: one row per district with its initial ``district_rows``, quartiles and bounds."""

    lookup: LookupTable
    rules: Sequence[FenceRule] = LISTING_FENCE_RULES

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        rules: Sequence[FenceRule] = LISTING_FENCE_RULES,
        approximate: bool = False,
    ) -> DistrictFences:
        """Fit fences for every district with at least ``MIN_GROUP_ROWS`` rows.

        Districts that fit in one task are shuffled once and processed in memory. Larger districts
        need one scan per IQR rule, shuffling only value counts. If ``approximate`` is set, all
        districts use per-rule scans that shuffle only quantile sketches.
        """
        rows = rows.where(f"{GROUP} IS NOT NULL").select(
            GROUP, *(rule.column for rule in rules)
        )
        district_counts = rows.groupBy(GROUP).agg(count("*").alias("district_rows"))
        is_large = f"district_rows > {task_rows(rows.sparkSession)}"
        districts = LookupTable.of(
            district_counts.where(f"district_rows >= {MIN_GROUP_ROWS}"),
            large=f"count_if({is_large})",
        )
        if approximate:
            quartiles = _compute_quartiles_distributed(
                rows, districts, rules, approximate
            )
        else:
            quartiles = _compute_quartiles_in_memory(
                districts.where(f"NOT {is_large}").join(rows, [GROUP]), rules
            )
            if districts.figures["large"]:
                in_memory_quartiles, distributed_quartiles = run_concurrently(
                    rows.sparkSession,
                    partial(checkpointed, quartiles),
                    partial(
                        _compute_quartiles_distributed,
                        rows,
                        districts.where(is_large),
                        rules,
                        approximate,
                    ),
                )
                quartiles = in_memory_quartiles.unionByName(distributed_quartiles)
        bound_exprs = [
            f"{sql} AS {name}"
            for rule in rules
            for sql, name in zip(rule.bounds, rule.stored_bounds)
        ]
        return cls(LookupTable.of(quartiles.selectExpr("*", *bound_exprs)), rules)

    def judge(self, rows: DataFrame) -> DataFrame:
        """Add ``has_fences`` and ``failed_column``, the first out-of-bounds column, if any."""
        when_clauses = " ".join(
            f"WHEN NOT {rule.within(rule.stored_bounds)} THEN '{rule.column}'"
            for rule in self.rules
        )
        return self.lookup.join(rows, [GROUP], "left").select(
            *rows.columns,
            expr("district_rows IS NOT NULL AS has_fences"),
            expr(
                f"CASE WHEN district_rows IS NULL THEN NULL {when_clauses} END AS failed_column"
            ),
        )

    def keep(self, rows: DataFrame) -> DataFrame:
        """Drop rows that fail a rule or have a null district. Districts without fences pass through."""
        flagged_df = self.judge(rows.where(f"{GROUP} IS NOT NULL"))
        return flagged_df.where("failed_column IS NULL").select(*rows.columns)

    def audit(self, rows: DataFrame) -> DataFrame:
        """Return the bounds and the input and removed row counts per fitted district and rule."""
        fields = ("field_name", "step_no", "q1", "q3", "lower_bound", "upper_bound")
        stack_args = []
        for step, rule in enumerate(self.rules, 1):
            quartiles = rule.quartiles or ["double(NULL)"] * 2
            stack_args += [
                f"'{rule.column}'",
                str(step),
                *quartiles,
                *rule.stored_bounds,
            ]
        unpivot_sql = f"stack({len(self.rules)}, {', '.join(stack_args)}) AS ({', '.join(fields)})"
        removal_counts = (
            self.judge(rows)
            .groupBy(GROUP, col("failed_column").alias("field_name"))
            .count()
        )
        cumulative_removed = (
            f"sum(rows_removed) OVER (PARTITION BY {GROUP} ORDER BY step_no)"
        )
        return (
            self.lookup.table.selectExpr(GROUP, "district_rows", unpivot_sql)
            .join(removal_counts, [GROUP, "field_name"], "left")
            .withColumn("rows_removed", coalesce("count", lit(0)))
            .selectExpr(
                GROUP,
                *fields,
                f"district_rows - {cumulative_removed} + rows_removed AS rows_before",
                "rows_removed",
                "100D * rows_removed / district_rows AS removed_pct",
            )
        )


def filter_within_fences(rows: DataFrame) -> DataFrame:
    """Fit fences on ``rows`` and return the listings that fall within them."""
    return DistrictFences.fit(rows).keep(rows)


def compute_value_distribution(rows: DataFrame, column: str) -> DataFrame:
    """Count each value of ``column`` per district large enough for fences, sorted by district and value."""
    value_counts = rows.groupBy(GROUP, column).agg(count("*").alias("listing_count"))
    district_counts = value_counts.groupBy(GROUP).agg(
        F.sum("listing_count").alias("district_rows")
    )
    eligible_df = value_counts.join(
        district_counts.where(f"district_rows >= {MIN_GROUP_ROWS}"), GROUP, "left_semi"
    )
    return eligible_df.where(f"{column} IS NOT NULL").orderBy(GROUP, column)


def removal_summary(audit_df: DataFrame, initial_row_count: int) -> DataFrame:
    """Summarise removals per district, per column and overall, as counts and percentages of input rows."""
    initial_count_sql = (
        f"if(grouping({GROUP}) = 0, max(rows_before), {initial_row_count}L)"
    )
    scope_sql = "CASE grouping_id() WHEN 1 THEN 'district' WHEN 2 THEN 'column' ELSE 'overall' END"
    return audit_df.groupingSets(
        [[GROUP], ["field_name"], []], GROUP, "field_name"
    ).agg(
        expr(f"{scope_sql} AS scope"),
        expr(f"{initial_count_sql} AS starting_rows"),
        expr("sum(rows_removed) AS rows_removed"),
        expr(f"100D * sum(rows_removed) / {initial_count_sql} AS removed_pct"),
    )


def _compute_quartiles_in_memory(
    rows: DataFrame, rules: Sequence[FenceRule]
) -> DataFrame:
    rule_specs = [
        (rule.column, rule.weight, rule.fixed, rule.quartiles) for rule in rules
    ]

    def fit_district(district: pa.Table) -> pa.Table:
        result = district.select([GROUP, "district_rows"])[:1]
        valid_mask = np.full(len(district), True)
        for column, weight, fixed_bounds, quartile_columns in rule_specs:
            values = district[column].to_numpy().astype(float)
            valid_values = values[valid_mask & ~np.isnan(values)]
            q1, q3 = (
                np.quantile(valid_values, _QUARTILE_PROBABILITIES)
                if len(valid_values)
                else (np.nan, np.nan)
            )
            lower, upper = fixed_bounds or (
                q1 - weight * (q3 - q1),
                q3 + weight * (q3 - q1),
            )
            valid_mask &= (lower <= values) & (values <= upper)
            for name, quartile in zip(quartile_columns, (q1, q3)):
                result = result.append_column(
                    name, pa.array([quartile], pa.float64(), from_pandas=True)
                )
        return result

    quartile_fields = [f"{name} double" for rule in rules for name in rule.quartiles]
    schema = ", ".join([f"{GROUP} string", "district_rows bigint", *quartile_fields])
    return rows.groupBy(GROUP).applyInArrow(fit_district, schema)


def _compute_quartiles_distributed(
    rows: DataFrame,
    districts: LookupTable,
    rules: Sequence[FenceRule],
    approximate: bool,
) -> DataFrame:
    predicate = "true"
    for rule in rules:
        if rule.quartiles:
            quartiles = _compute_group_quartiles(
                districts.join(rows, [GROUP]).where(predicate), rule, approximate
            )
            districts = LookupTable.of(districts.table.join(quartiles, GROUP, "left"))
        predicate += f" AND {rule.within(rule.bounds)}"
    return districts.table


def _compute_group_quartiles(
    rows: DataFrame, rule: FenceRule, approximate: bool
) -> DataFrame:
    if not approximate:
        value_counts = ValueCounts.of(rows, rule.column, [GROUP])
        return value_counts.quantiles(
            dict(zip(rule.quartiles, _QUARTILE_PROBABILITIES))
        )
    sketch = percentile_approx(
        col(rule.column).cast("double"), _QUARTILE_PROBABILITIES, SKETCH_ACCURACY
    )
    return rows.groupBy(GROUP).agg(
        *(sketch[index].alias(name) for index, name in enumerate(rule.quartiles))
    )
