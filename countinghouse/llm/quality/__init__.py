"""Text quality filtering with repetition rules and a trained classifier."""
