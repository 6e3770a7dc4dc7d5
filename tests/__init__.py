"""Tests for the matinee library."""

import pytest

pytest.register_assert_rewrite("tests.support")
