"""Query plans over raw feed snapshots and the end-to-end jobs."""
