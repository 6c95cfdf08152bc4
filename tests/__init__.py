"""Tests of the recurra library."""
