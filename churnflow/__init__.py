"""churnflow: retail order analytics and churn modelling as Spark DataFrame jobs.

Raw marketplace extracts (orders, customers, items, payments, reviews) are landed
unchanged, cleaned into one row per delivered and paid order, rolled up into
recency / frequency / monetary features per person with a churn label, and then
modelled: median imputation, a repeatable hash split, logistic regression with its
Wald table and deviances, hold-out accuracy and ROC/AUC, Kaplan-Meier retention
curves and histograms.  Every step is a function from DataFrames to a DataFrame,
so Catalyst plans the whole chain and the work runs on the executors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
