"""The command line entry point runs the daily load and a backfill."""

import os

from casegrid.__main__ import main
from tests.helpers import data_dir


def test_daily_command(spark, scratch, capsys):
    main(["daily", "--sources", data_dir("sf0.001"), "--work", scratch, "--date", "2024-06-20",
          "--no-landing"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert [line.split("\t")[0] for line in lines] == [
        "complaint_facts", "news_facts", "dim_complaints", "dim_users", "dim_admins",
        "dim_complaint_processes", "dim_news"]
    assert sorted(os.listdir(scratch)) == ["quarantine", "staging", "warehouse"]


def test_backfill_command(spark, scratch, capsys):
    main(["backfill", "--sources", data_dir("sf0.001"), "--warehouse", os.path.join(scratch, "wh"),
          "--from", "2024-06-19", "--to", "2024-06-20", "--run", "first"])
    assert len(capsys.readouterr().out.strip().splitlines()) == 10
