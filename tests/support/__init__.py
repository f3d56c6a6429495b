"""Test data and slow but simple reference implementations. All names, addresses and contact details are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support.tables")
