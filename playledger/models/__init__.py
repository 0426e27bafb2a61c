"""Models trained on plays and the data mart using Spark ML and Spark aggregations."""
