"""Reusable DataFrame operators: cohorts, histograms, quantiles, box
statistics, kernel density, bootstrap intervals and latest-record merges."""
