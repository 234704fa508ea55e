"""Tests for the mailscope library."""

import pytest

pytest.register_assert_rewrite("tests.support")
