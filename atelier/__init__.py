"""atelier: a content-based fashion recommender built on Spark DataFrames.

The library turns a raw product catalogue into label-coded item vectors,
parses and validates item records and shopper ratings, finds the items most
similar to a given one by cosine, builds product (or sum) user profiles and
ranks unseen items against them, and generates reproducible synthetic
ratings. Every job is a DataFrame plan that Spark optimises and distributes;
Python runs only inside Arrow-batched tasks where a blocked matrix product is
needed.
"""

__all__ = ["session"]
