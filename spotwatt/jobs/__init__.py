"""Batch jobs that read landed tables or upstream outputs and write their results to a workspace."""
