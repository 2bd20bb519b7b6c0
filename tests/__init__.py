"""Tests for the starloom package."""

import pytest

pytest.register_assert_rewrite("tests.support")
