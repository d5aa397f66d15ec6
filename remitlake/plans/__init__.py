"""Multi-step warehouse pipelines: refreshes, test-gated builds, backfills and recovery drills."""
