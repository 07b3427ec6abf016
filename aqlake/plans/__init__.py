"""Multi-step plans: layer writes, gated publish, backfill, incremental merges."""
