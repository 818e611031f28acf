"""Exploratory queries for inspecting a feed, each using one building block of the larger jobs."""
