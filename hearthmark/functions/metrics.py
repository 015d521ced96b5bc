"""Error metrics as aggregate expressions over ``actual_price`` and ``predicted_price``.

All metrics support partial aggregation, so any combination costs one pass and one small shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The tuning objective treats errors up to this fraction of the price as zero.
RELATIVE_ERROR_TOLERANCE = 0.05
# Added to the price to avoid division by zero.
PRICE_EPSILON = 1e-10

_ACTUAL = "double(actual_price)"
_ERROR = f"(predicted_price - {_ACTUAL})"
_LOG_ERROR = f"(log1p(greatest(predicted_price, 0D)) - log1p(greatest({_ACTUAL}, 0D)))"

ABSOLUTE_ERROR = f"abs({_ERROR})"
PERCENTAGE_ERROR = f"try_divide(100 * {ABSOLUTE_ERROR}, {_ACTUAL})"
IS_VALID_PREDICTION = (
    "actual_price IS NOT NULL AND abs(predicted_price) < double('inf')"
)


def _r2(tolerance_condition: str = "false") -> str:
    ss_res = f"sum(if({tolerance_condition}, 0D, {_ERROR} * {_ERROR}))"
    ss_tot = f"var_pop({_ACTUAL}) * count(*)"
    return f"if(min(actual_price) < max(actual_price), 1 - try_divide({ss_res}, {ss_tot}), NULL)"


def _within_tolerance(relative_tolerance: float) -> str:
    return f"try_divide({ABSOLUTE_ERROR}, {_ACTUAL}) <= {relative_tolerance}D"


_METRICS = {
    "row_count": "count(*)",
    "r2": _r2(),
    "rmse": f"sqrt(avg({_ERROR} * {_ERROR}))",
    "mae": f"avg({ABSOLUTE_ERROR})",
    "mape": f"100 * avg(abs({_ERROR} / ({_ACTUAL} + {PRICE_EPSILON})))",
    "strict_mape": f"if(bool_or(actual_price = 0), NULL, avg({PERCENTAGE_ERROR}))",
    "rmsle": f"sqrt(avg({_LOG_ERROR} * {_LOG_ERROR}))",
    # Tolerance-adjusted R2: errors small enough for a buyer to accept count as zero.
    "tpr2_5": _r2(_within_tolerance(RELATIVE_ERROR_TOLERANCE)),
    "tpr2_7": _r2(_within_tolerance(0.07)),
    "tpr2_10": _r2(_within_tolerance(0.1)),
    "tr2_100k": _r2(f"{ABSOLUTE_ERROR} <= 100000"),
}


def metrics(*names: str) -> list[Column]:
    """Return the requested metrics, aliased by name. R2 metrics are null if the actual price is constant."""
    return [expr(f"{_METRICS[name]} AS {name}") for name in names]
