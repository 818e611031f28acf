"""Ingest data from the file server and the population API into the landing folder."""
