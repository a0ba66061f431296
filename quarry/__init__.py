"""Text, link-graph and rating analytics on Spark DataFrames."""
