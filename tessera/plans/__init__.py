"""Ready-made jobs: each reads the tables it needs from a folder of Parquet tables and
returns its result as a DataFrame. ``tessera.plans.jobs`` runs them with their outputs."""
