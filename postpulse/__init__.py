"""Collect, publish and analyse social posts with Spark, in batch or as a stream."""

__version__ = "0.1.0"
