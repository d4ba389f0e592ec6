"""Archive models, run orchestration, and maintenance and reporting jobs."""
