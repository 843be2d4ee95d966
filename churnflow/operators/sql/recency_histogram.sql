-- Persons per recency bin and churn status on 40 shared bins.
SELECT status, bin, lo, hi, n FROM feature_histograms WHERE feature = 'recency_days'
