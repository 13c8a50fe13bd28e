"""Spark-native product-review scoring and related-product recommendation.

The package turns raw review and catalogue lines into keyed tables (review
counts, mean ratings, volume-aware scores, related lists, metadata, display
cards) and ranks recommendations for seed products, one request, a table of
requests or the whole catalogue.  Every operator is a DataFrame-to-DataFrame
function; I/O lives in ``shelfwise.sources`` and job wiring in
``shelfwise.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
