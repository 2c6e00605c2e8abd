"""Conventions for the folders and tables that jobs write, on any file system that Spark supports."""
