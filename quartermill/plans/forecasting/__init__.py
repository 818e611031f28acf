"""Time series forecasting with automatic model selection per series.

``preparation`` preprocesses each series, ``selection`` fits six candidate models and selects the
best, and ``projection`` generates forecasts and backtests them on held-out quarters.
"""
