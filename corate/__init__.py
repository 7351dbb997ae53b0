"""Set similarity and collaborative filtering for large ratings tables on Spark."""
