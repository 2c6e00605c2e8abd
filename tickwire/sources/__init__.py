"""Input readers and validation for raw updates, snapshots, metric files and received documents."""
