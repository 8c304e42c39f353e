"""Tests for the corpus operators. All texts, names and numbers in these tests are synthetic."""
