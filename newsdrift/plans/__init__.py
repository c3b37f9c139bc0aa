"""Batch jobs. Each reads its inputs from the given locations, writes its output atomically and returns counts."""
