"""Streaming jobs: per-site statistics and features kept current as observations arrive."""
