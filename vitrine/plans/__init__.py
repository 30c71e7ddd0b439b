"""End-to-end jobs: cleaning (transform), loading, the dashboard, and one entry per report or step
that reads the raw exports from a folder (``vitrine.plans.jobs``)."""
