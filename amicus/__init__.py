"""amicus: Spark-native batch and streaming analytics for friendship graphs and business reviews.

The package reads adjacency-list, review and business text, validates every line, and answers
graph questions (mutual friends, triangles, components, ranks) and rating questions (means,
top lists, locality filters) as Spark DataFrame plans.

Subpackages:
    functions  -- column expressions shared by the parsers and operators
    sources    -- line tables, parsers with quarantine, tab-separated result files
    operators  -- DataFrame -> DataFrame building blocks (graph, ratings, change feed, learning)
    plans      -- end-to-end queries over a folder of tables, and the text-to-text jobs
    streaming  -- Structured Streaming versions of the rating and change-feed jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
