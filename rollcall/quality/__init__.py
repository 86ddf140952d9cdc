"""Data quality checks and repairs for schema drift, anomalous months and duplicate identities."""
