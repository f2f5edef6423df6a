"""DataFrame -> DataFrame operators: graph, ratings, reviews, change feed and learning."""
