"""Maintenance of large tables: partial reloads, archiving, compaction, clustering and schema evolution."""
