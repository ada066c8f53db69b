"""Structured Streaming jobs: polled ids to a deduplicated story archive, the story topic, and star counts."""
