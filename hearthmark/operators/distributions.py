"""Chart tables for the distribution of one column: histograms, density curves and box plots."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, lit
from pyspark.sql.types import IntegralType

from hearthmark.operators.joins import LookupTable, build_group_join_key
from hearthmark.operators.quantiles import QUARTILES, ValueCounts

DENSITY_POINTS = 200
WHISKER_IQR_MULTIPLIER = 1.5

# Distances, in bandwidths, beyond which the Gaussian kernel underflows to zero in double precision
# and is too small to show in a plot, respectively.
_KERNEL_CUTOFF = 39
_VISIBLE_KERNEL_CUTOFF = 9
# Bin indices are 32-bit integers.
_MAX_BINS = 2**31 - 1


def _automatic_bin_count(counts: ValueCounts, row_count: int, span: float) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts."""
    quartiles = counts.quantiles().first()
    width = span / (math.log2(row_count) + 1)
    if quartiles.q3 > quartiles.q1:
        width = min(width, 2 * (quartiles.q3 - quartiles.q1) / row_count ** (1 / 3))
    if span / width > _MAX_BINS:
        raise ValueError(
            f"Extreme values would need {span / width:.3g} bins; remove the outliers first"
        )
    return math.ceil(span / width)


def _bin_index_expr(counts: ValueCounts, low: float, high: float, bins: int) -> str:
    if isinstance(counts.table.schema["value"].dataType, IntegralType):
        # Integer arithmetic guarantees that a value on a bin edge is assigned to the correct bin.
        return f"least((CAST(value AS decimal(20, 0)) - {low}) * {bins} div {high - low}, {bins - 1})"
    return f"least(floor((value - {low!r}D) * {bins} / {high - low!r}D), {bins - 1})"


def compute_histogram(counts: ValueCounts, bins: int | None = None) -> DataFrame:
    """Compute an equal-width histogram from the minimum to the maximum value, including empty bins."""
    row_count, low, high = counts.table.agg(
        F.sum("count"), F.min("value"), F.max("value")
    ).first()
    if row_count is None:
        bins, low, high, bin_index = 0, 0, 0, "0"
    elif low == high:
        bins, low, high, bin_index = 1, low - 0.5, high + 0.5, "0"
    else:
        bins = bins or _automatic_bin_count(counts, row_count, high - low)
        bin_index = _bin_index_expr(counts, low, high, bins)

    def edge_expr(index: str) -> str:
        return f"if({index} = {bins}, {high!r}D, {low!r}D + ({index}) * {high - low!r}D / {bins})"

    binned = counts.table.selectExpr(f"{bin_index} AS id", "count")
    all_bins = binned.sparkSession.range(bins).withColumn("count", lit(0))
    totals = (
        binned.unionByName(all_bins)
        .groupBy("id")
        .agg(F.sum("count").alias("listing_count"))
    )
    return totals.selectExpr(
        "int(id) AS bin_no",
        f"{edge_expr('id')} AS bin_low",
        f"{edge_expr('id + 1')} AS bin_high",
        "listing_count",
    )


def _build_density_grids(counts: DataFrame, margin: int) -> LookupTable:
    """Compute the size, Scott's rule bandwidth and grid of each ``_group`` with at least two distinct values."""
    means = LookupTable.of(
        counts.groupBy("_group").agg(
            expr("sum(double(value) * count) / sum(count) AS mean")
        )
    )
    variance = (
        "try_divide(sum(count * (value - mean) * (value - mean)), sum(count) - 1)"
    )
    return LookupTable.of(
        means.join(counts, ["_group"])
        .groupBy("_group")
        .agg(
            expr("sum(count) AS size"),
            expr(f"sqrt({variance}) * pow(sum(count), -0.2D) AS bandwidth"),
            expr("double(min(value)) AS low"),
            expr("double(max(value)) AS high"),
        )
        .where("low < high")
        .selectExpr(
            "_group",
            "size",
            "bandwidth",
            f"low - {margin} * bandwidth AS start",
            f"(high - low + {2 * margin} * bandwidth) / {DENSITY_POINTS - 1} AS step",
        )
    )


def compute_density_curves(
    counts: ValueCounts, margin: int = 0, bins_per_bandwidth: int | None = None
) -> DataFrame:
    """Compute a Gaussian KDE per group, on a grid extending ``margin`` bandwidths beyond the data.

    The curve is exact unless ``bins_per_bandwidth`` is set, in which case values are first binned and
    replaced by their bin's mean. This bounds the work per group regardless of cardinality.
    """
    values = counts.table.select(
        build_group_join_key(counts.keys).alias("_group"), "value", "count"
    )
    grids = _build_density_grids(values, margin)
    grid_columns = grids.table.columns
    weighted_values = grids.join(values, ["_group"])
    if bins_per_bandwidth:
        bin_index = expr(f"floor((value - start) / bandwidth * {bins_per_bandwidth})")
        weighted_values = weighted_values.groupBy(*grid_columns, bin_index).agg(
            expr("sum(double(value) * count) / sum(count) AS value"),
            expr("sum(count) AS count"),
        )

    def grid_index_expr(offset: int) -> str:
        position = f"(value + {offset} * bandwidth - start) / step"
        return f"int(least(greatest(rint({position}), 0), {DENSITY_POINTS - 1}))"

    cutoff = _VISIBLE_KERNEL_CUTOFF if bins_per_bandwidth else _KERNEL_CUTOFF
    points_in_range = (
        f"explode(sequence({grid_index_expr(-cutoff)}, {grid_index_expr(cutoff)}))"
    )
    contributions = weighted_values.withColumn(
        "point_no", expr(points_in_range)
    ).selectExpr(
        "_group",
        "point_no",
        "count * exp(-pow((start + point_no * step - value) / bandwidth, 2) / 2) AS share",
    )
    all_points = grids.table.selectExpr(
        "_group",
        f"explode(sequence(0, {DENSITY_POINTS - 1})) AS point_no",
        "0D AS share",
    )
    sums = (
        contributions.unionByName(all_points)
        .groupBy("_group", "point_no")
        .agg(expr("sum(share) AS share"))
    )
    density = "share / (size * bandwidth * sqrt(2 * pi()))"
    return grids.join(sums, ["_group"]).selectExpr(
        *(f"_group.{key}" for key in counts.keys),
        "point_no",
        "bandwidth",
        "start + point_no * step AS grid_value",
        f"if({density} < 1e-30, 0D, {density}) AS density",
    )


@dataclass(frozen=True)
class BoxPlotStats:
    """Box plot statistics per group, and the outlier values with their counts."""

    boxes: DataFrame
    outliers: DataFrame


def compute_box_plot_stats(counts: ValueCounts) -> BoxPlotStats:
    """Compute quartiles, whiskers and outliers per group. Whiskers end at the last values within the IQR fences."""
    keys = counts.keys
    quartiles = LookupTable.of(counts.quantiles())
    flagged_df = quartiles.join(counts.table, keys).selectExpr(
        "*",
        f"value < q1 - {WHISKER_IQR_MULTIPLIER}D * (q3 - q1) AS below",
        f"value > q3 + {WHISKER_IQR_MULTIPLIER}D * (q3 - q1) AS above",
    )
    boxes = flagged_df.groupBy(*keys).agg(
        expr("sum(count) AS value_count"),
        *(first(name).alias(name) for name in QUARTILES),
        expr("least(first(q1), min(value) FILTER (WHERE NOT below)) AS whisker_low"),
        expr(
            "greatest(first(q3), max(value) FILTER (WHERE NOT above)) AS whisker_high"
        ),
        expr("sum(if(below, count, 0)) AS outliers_below"),
        expr("sum(if(above, count, 0)) AS outliers_above"),
    )
    return BoxPlotStats(
        boxes, flagged_df.where("below OR above").select(*keys, "value", "count")
    )
