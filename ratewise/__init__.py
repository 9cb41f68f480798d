"""ratewise: similar-title search and rating prediction as Spark DataFrame jobs.

The library turns a rating event log into clean current ratings, finds titles
whose audiences overlap (MinHash + banded LSH with exact Jaccard
verification), predicts requested ratings with Pearson-weighted user
neighbourhoods or ALS matrix factorisation, and evaluates the results.
Every operator takes and returns DataFrames, so Catalyst plans the work and
the cluster runs it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
