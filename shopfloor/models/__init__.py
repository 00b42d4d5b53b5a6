"""Iterative and machine learning models: work cells, rejection factors, forecasts and outliers."""
