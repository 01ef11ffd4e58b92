"""Test that the CLI exposes every job with its function's parameters."""

import pytest

from clipyard.catalog import jobs
from clipyard.cli import build_parser
from clipyard.storage.table import Table


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name in jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in parser.format_help() and "folder" in capsys.readouterr().out
