"""DataFrame-to-DataFrame operators: relational steps, graph algorithms, sparse
matrices, clustering, sketches and incremental merges."""
