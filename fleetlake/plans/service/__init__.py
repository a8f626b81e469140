"""Passenger service metrics: stops, travel times, traffic and fleet utilization."""
