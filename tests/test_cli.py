"""Test the command-line interface."""

import pytest
from vitrine import cli
from vitrine.plans import get_all_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())
