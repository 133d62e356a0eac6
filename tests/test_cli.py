"""The command-line job in both modes."""

from __future__ import annotations

import pytest

from tickweave.__main__ import parse_args


def test_mode_is_resolved_like_a_launch():
    assert parse_args(["--out", "x"]).mode == "STREAM"
    assert parse_args(["--env.type", "table", "--out", "x"]).mode == "TABLE"
    with pytest.raises(SystemExit):
        parse_args(["--env.type", " table", "--out", "x"])
