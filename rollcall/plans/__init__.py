"""Multi-step jobs that write tables: builds, merges, fetches and the scheduled refresh."""
