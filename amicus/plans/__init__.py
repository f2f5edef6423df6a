"""End-to-end queries over a folder of input tables, and the text-to-text batch jobs.

Every query function takes ``(spark, folder)``: the folder holds the parquet tables
(adjacency_lines, review_lines, business_lines, friendship_changes, pair_requests).
"""
