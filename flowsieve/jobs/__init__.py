"""Batch jobs: each reads its input locations and publishes tables under an output location."""
