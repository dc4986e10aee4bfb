"""Readers and writers for input tables, the warehouse, reports and keyed tables."""
