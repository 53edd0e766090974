"""Forecasting models. Data stays partitioned in Spark; only model parameters are ever collected or broadcast."""
