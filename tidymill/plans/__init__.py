"""Execution utilities for truncating lineage and tuning query plans."""
