"""End-to-end jobs and named queries over a folder of tables."""
