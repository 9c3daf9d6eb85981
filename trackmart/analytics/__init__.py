"""Warehouse analytics: charts, sessions, audience metrics, concurrency and related music."""
