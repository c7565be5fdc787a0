"""Forecasting and scoring models trained on order data and the rate archive.

Each model pre-aggregates its data in Spark, so iterative training runs on weighted aggregate rows
whose count barely grows with the size of the input tables.
"""
