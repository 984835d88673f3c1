"""Tests for the corpus operators. All sample text is synthetic."""
