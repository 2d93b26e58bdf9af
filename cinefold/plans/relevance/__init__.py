"""Full-text film search: an inverted index and relevance ranking."""
