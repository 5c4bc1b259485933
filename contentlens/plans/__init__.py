"""Report runs: shared facts, per-report entry points and batch jobs."""
