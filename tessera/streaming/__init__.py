"""Structured Streaming jobs: the tables are read as streams of rows and the results
kept current batch by batch, with state and progress in a checkpoint folder."""
