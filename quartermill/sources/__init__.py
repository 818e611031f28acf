"""Data sources and sinks: input tables, the landing folder, file formats and warehouse tables."""
