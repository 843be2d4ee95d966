-- Exact interpolated median and count of non-missing values per feature.
SELECT feature, quantile_cont(value, 0.5) AS median, count(value) AS values
FROM feature_long GROUP BY feature
