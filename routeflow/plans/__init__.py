"""Whole jobs: from input tables to stored route tables and reports."""
