"""Iterative graph algorithms built from joins and aggregations over ``src, dst`` edge tables.

Each algorithm runs to convergence and checkpoints its state to shared storage, so losing an executor
costs only one iteration. No step collects a node's full adjacency list in one place.
"""
