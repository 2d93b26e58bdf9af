"""Analytics on the bipartite graph of people and films, linked by credits."""
