"""Input tables, line parsers with quarantine, and tab-separated result files."""

from amicus.sources.adjacency import (
    accepted_adjacency_lines,
    adjacency_line_errors,
    classify_adjacency_lines,
    listed_edges,
    listing,
    parse_adjacency,
)
from amicus.sources.businesses import business_line_errors, classify_business_lines, parse_businesses
from amicus.sources.quality import line_quality_summary
from amicus.sources.results import read_tab_separated, render_tab_separated, write_tab_separated
from amicus.sources.reviews import classify_review_lines, parse_reviews, review_line_errors
from amicus.sources.tables import (
    ADJACENCY_LINES,
    BUSINESS_LINES,
    FRIENDSHIP_CHANGES,
    PAIR_REQUESTS,
    REVIEW_LINES,
    SIGNUP_LINES,
    read_table,
    read_text_lines,
)

__all__ = [
    "ADJACENCY_LINES",
    "BUSINESS_LINES",
    "FRIENDSHIP_CHANGES",
    "PAIR_REQUESTS",
    "REVIEW_LINES",
    "SIGNUP_LINES",
    "accepted_adjacency_lines",
    "adjacency_line_errors",
    "business_line_errors",
    "classify_adjacency_lines",
    "classify_business_lines",
    "classify_review_lines",
    "line_quality_summary",
    "listed_edges",
    "listing",
    "parse_adjacency",
    "parse_businesses",
    "parse_reviews",
    "read_table",
    "read_tab_separated",
    "read_text_lines",
    "render_tab_separated",
    "review_line_errors",
    "write_tab_separated",
]
