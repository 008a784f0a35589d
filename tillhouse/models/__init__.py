"""Models trained on warehouse data. Forecasts are returned with their held-out actuals."""

from datetime import date

# Default train/test cutoff: sales models train on earlier days and are tested from this date on.
BACKTEST_START = date(2025, 10, 1)
