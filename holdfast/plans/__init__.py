"""Batch jobs that compose operators into pipelines and write their outputs and reports."""
