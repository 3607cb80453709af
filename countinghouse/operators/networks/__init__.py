"""Graph analytics on transfers between accounts. External IDs are also treated as accounts."""
