"""Toxic passage detection using a maximal-scoring segment search over token log-odds."""
