"""Feed descriptions and readers for delivered files and stored tables."""
