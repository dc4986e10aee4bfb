"""Batch jobs: each reads tables from a data folder, applies operators and writes its outputs."""
