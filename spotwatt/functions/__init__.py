"""Scalar column expressions. None of them depends on the session's time zone."""
