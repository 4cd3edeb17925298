"""Exploratory analysis: chart data computed on the cluster from the full dataset."""
