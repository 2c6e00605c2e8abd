"""DataFrame transformations: updates to snapshots, snapshots to documents, and documents back to rows."""
