"""Models that impute missing ratings, runtimes and genres, and find similar titles."""
