"""Ready-made queries that read tables from a folder, and batch jobs with entry points."""
