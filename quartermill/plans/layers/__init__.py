"""The bronze (raw), silver (cleaned) and gold (reporting) tables, and the refresh that builds them."""
