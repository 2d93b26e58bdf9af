"""Machine learning models that enrich the catalog: genres, ratings, themes and recommendations."""
