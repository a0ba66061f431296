"""DataFrame operators for corpora, link graphs, ratings, canopies and k-means."""
