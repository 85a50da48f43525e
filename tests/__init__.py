"""Tests for the library. All names, addresses and business numbers are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
