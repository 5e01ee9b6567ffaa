"""Structured Streaming jobs that keep holdout tables current between monthly runs."""
