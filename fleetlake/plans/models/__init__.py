"""Forecasting and scoring models trained on historical events."""

from datetime import UTC, datetime

# Default train/test split: predictive models train on data before this time and score the rest.
TRAIN_CUTOFF = datetime(2025, 3, 8, tzinfo=UTC)
