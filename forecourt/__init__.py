"""Forecourt: Spark jobs that turn a crawl of a used-car marketplace into a warehouse of ads."""

__version__ = "0.1.0"
