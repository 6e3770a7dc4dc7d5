"""Tests for the corpus operators. All texts, insults and addresses in these tests are synthetic."""
