"""Incremental jobs: file streams with checkpointed progress, and keyed merges."""
