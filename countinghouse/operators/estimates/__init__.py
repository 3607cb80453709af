"""Sketch-based approximations for ledgers where exact aggregation is too expensive."""
