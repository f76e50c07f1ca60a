"""Structured Streaming jobs: file-feed ingestion, windowed sales with a
lateness limit, and micro-batch merges that keep dimensions and snapshots
current. Every query checkpoints its progress and applies each micro-batch
once (keyed by batch id), so a restart neither loses nor repeats rows."""
