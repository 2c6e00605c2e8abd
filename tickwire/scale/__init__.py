"""General utilities for handling data skew, so that a hot key does not overload a single task."""
