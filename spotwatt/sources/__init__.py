"""Readers for the landed tables and for the CSV and JSON documents inside them."""
