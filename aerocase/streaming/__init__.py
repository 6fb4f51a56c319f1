"""Structured Streaming jobs: incremental upserts of arriving exports."""
