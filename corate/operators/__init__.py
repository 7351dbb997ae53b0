"""DataFrame-to-DataFrame transformations that neither take paths nor manage a SparkSession."""
