"""Relational building blocks: eligibility, marts, change-feed merging and data-quality profiles."""
