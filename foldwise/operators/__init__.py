"""DataFrame transformations for encoding, resampling, counting, voting and decomposition."""
