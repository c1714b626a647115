"""Spark ML layer: feature assembly, boosted-tree fits, metrics, ensembles, tuning."""
