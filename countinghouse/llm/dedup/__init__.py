"""Near-duplicate detection with b-bit MinHash signatures and a multi-index Hamming join."""
