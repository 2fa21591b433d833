"""Tests for the corpus operators. All texts, insults, names, addresses and card numbers are synthetic."""
