"""Whole jobs: each reads the tables under a folder and composes operators."""
