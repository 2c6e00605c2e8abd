"""Models trained on fleet metrics."""
