"""Forecasting models on MLlib: features, training, evaluation and recursive forecasts."""
