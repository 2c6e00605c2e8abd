"""Operational analytics queries over application metrics."""
