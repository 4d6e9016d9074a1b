"""Structured Streaming jobs that consume the payment feed."""
