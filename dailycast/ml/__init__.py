"""Spark ML estimators and models: median imputation, weekday indicators, median baseline and exact regression trees."""
