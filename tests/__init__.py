"""Tests for the staymart library."""

import pytest

pytest.register_assert_rewrite("tests.support")
