"""The command line lists jobs and runs one."""

from __future__ import annotations

from compare import data_dir

from tillscope.__main__ import jobs, main


def test_list_and_run_one_job(spark, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "monthly_kpis:" in listed and len(jobs()) >= 60
    assert main(["job", "top_countries", "--tables", data_dir("sf0.001"), "--rows", "3"]) == 0
    assert "revenue" in capsys.readouterr().out
    assert main(["job", "no_such_job", "--tables", data_dir("sf0.001")]) == 2
