"""Purchase and account mining: sketches, basket analysis, similarity search and account linkage."""
