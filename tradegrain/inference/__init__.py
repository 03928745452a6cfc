"""Confidence intervals and hypothesis tests on trades. Spark aggregates the data; the driver computes p-values."""
