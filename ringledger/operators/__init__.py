"""Reusable table operators: pricing, version resolution, chains, merges, validation."""
