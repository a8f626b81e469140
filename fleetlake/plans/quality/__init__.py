"""Data quality checks for the event feed and on-board sensors."""
