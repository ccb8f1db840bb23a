import inspect

from meterflow.__main__ import main
from meterflow.plans.catalog import jobs


def test_command_line_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(jobs())


def test_command_line_runs_a_job(spark, sf001, capsys):
    assert main(["site_mix", sf001]) == 0
    assert "site_mix:" in capsys.readouterr().out
