"""Graph analytics on accounts and hashtags, implemented as iterative joins and aggregations."""
