"""Readers for the input tables and the profit service, and storage for job outputs."""
