"""Whole jobs and named reports composed from the operators."""
