"""Readers for raw inputs, and readers and writers for the stores and datasets."""
