"""Tests for the barcast library."""
