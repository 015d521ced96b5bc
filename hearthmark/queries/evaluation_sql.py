"""DuckDB SQL equivalents of the evaluation queries."""

_VALID_PREDICTIONS = """(
    SELECT *, actual_price::DOUBLE AS y, predicted_price AS p, p - y AS e FROM predictions
    WHERE actual_price IS NOT NULL AND isfinite(predicted_price))"""


def _r2_sql(tolerance_condition: str = "false") -> str:
    return f"if(min(y) < max(y), 1 - sum(if({tolerance_condition}, 0, e * e)) / (var_pop(y) * count(y)), NULL)"


def _tolerance_r2_sql(relative_tolerance: float) -> str:
    return _r2_sql(f"abs(e) / nullif(y, 0) <= {relative_tolerance}")


_RMSE = "sqrt(avg(e * e))"
_MAPE = "100 * avg(abs(e / (y + 1e-10)))"
_RMSLE = "sqrt(avg((ln(1 + greatest(p, 0)) - ln(1 + greatest(y, 0))) ** 2))"

REGRESSION_METRICS = f"""
SELECT model_name, split_name, count(*) AS row_count, {_r2_sql()} AS r2, {_RMSE} AS rmse,
    avg(abs(e)) AS mae, median(abs(e)) AS median_ae, {_MAPE} AS mape, {_RMSLE} AS rmsle
FROM {_VALID_PREDICTIONS} GROUP BY model_name, split_name"""

TOLERANCE_R2_SCORES = f"""
SELECT model_name, split_name, count(*) AS row_count, {_tolerance_r2_sql(0.05)} AS tpr2_5,
    {_tolerance_r2_sql(0.07)} AS tpr2_7, {_tolerance_r2_sql(0.1)} AS tpr2_10, {_r2_sql('abs(e) <= 100000')} AS tr2_100k
FROM {_VALID_PREDICTIONS} GROUP BY model_name, split_name"""

PERCENTAGE_ERROR_DISTRIBUTION = f"""
SELECT model_name, split_name, count(*) AS row_count, avg(pct) AS mean_pct,
    {', '.join(f'quantile_cont(pct, {percentile / 100}) AS p{percentile}' for percentile in (25, 50, 75, 90, 95))}
FROM (SELECT *, 100 * abs(e) / y AS pct FROM {_VALID_PREDICTIONS} WHERE y <> 0) GROUP BY model_name, split_name"""

METRICS_BY_PRICE_RANGE = f"""
SELECT model_name, if(y < 3500000, 'low', 'high') AS price_range, count(*) AS row_count,
    {_r2_sql()} AS r2, {_RMSE} AS rmse, {_RMSLE} AS rmsle, avg(abs(e)) AS mae,
    if(min(y) = 0, NULL, 100 * avg(abs(e) / nullif(y, 0))) AS mape, {_tolerance_r2_sql(0.05)} AS tpr2_5
FROM {_VALID_PREDICTIONS} WHERE split_name = 'test' AND y >= 0 GROUP BY model_name, price_range"""

CV_SCORE_SUMMARY = f"""
SELECT model_name, count(*) AS fold_count, count(*) - count(score) AS failed_folds,
    avg(coalesce(score, -1)) AS cv_mean, stddev_pop(coalesce(score, -1)) AS cv_std,
    greatest(cv_mean, -0.5) AS objective, avg(mape) AS cv_mape, avg(rmsle) AS cv_rmsle
FROM (SELECT DISTINCT model_name, [repeat_no, fold_no] AS fold FROM predictions WHERE split_name = 'cv')
LEFT JOIN (
    SELECT model_name, [repeat_no, fold_no] AS fold, {_tolerance_r2_sql(0.05)} AS score,
        {_MAPE} AS mape, {_RMSLE} AS rmsle
    FROM {_VALID_PREDICTIONS} WHERE split_name = 'cv' GROUP BY model_name, fold) USING (model_name, fold)
GROUP BY model_name"""

MODEL_LEADERBOARD = f"""
SELECT model_name, (row_number() OVER (ORDER BY cv_mean DESC, model_name))::INTEGER AS rank_no,
    rank_no = 1 AS is_best, cv_mean, cv_std, train_tpr2, test_tpr2,
    train_tpr2 / nullif(test_tpr2, 0) AS overfit_ratio, train_tpr2 - cv_mean AS train_cv_gap
FROM ({CV_SCORE_SUMMARY}) LEFT JOIN (
    SELECT model_name, any_value(tpr2_5) FILTER (split_name = 'train') AS train_tpr2,
        any_value(tpr2_5) FILTER (split_name = 'test') AS test_tpr2
    FROM ({TOLERANCE_R2_SCORES}) GROUP BY model_name) USING (model_name)"""
