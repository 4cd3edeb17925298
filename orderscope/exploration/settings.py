"""Binning, sampling and trimming settings for the exploratory charts and tables."""

HISTOGRAM_BINS = 60
EXTREME_ROWS = 10
PERCENTILES = (25, 50, 75, 90, 95, 99)

# Sample size and random seed for scatter plots.
SAMPLE_ROWS = 5000
SAMPLE_SEED = 42

# Quantile bounds for charts that trim long tails.
UPPER_TRIM_QUANTILES = (0.0, 0.99)
TWO_SIDED_TRIM_QUANTILES = (0.01, 0.99)

# Higher installment counts are too rare to get their own box plot.
MAX_CHARTED_INSTALLMENTS = 10
