"""DataFrame-to-DataFrame building blocks: the star, analytics, quality checks and summaries."""
