"""Gold-layer customer features, historical snapshots and preprocessing for models."""
