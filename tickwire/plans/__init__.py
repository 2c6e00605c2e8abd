"""End-to-end batch jobs that read inputs, write tables and documents, and deliver reports."""
