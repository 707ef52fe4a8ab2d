"""The command-line front end drives init, load and the rollups in order."""

import pytest


def test_cli_runs_jobs_in_order(spark, small, scratch):
    from sightline.__main__ import main

    log = f"{small}/raw_logs.parquet"
    wh = f"{scratch}/wh"
    main(["init", "--warehouse", wh, "--calendar", "2025-05-01", "2026-01-31", "--seed", small, "--log", log])
    load = main(["load", "--warehouse", wh, "--log", log])
    assert load["status"] == "SU" and load["process_id"] == 22
    assert main(["load", "--warehouse", wh, "--log", log])["status"] == "SKIPPED"
    daily = main(["daily", "--warehouse", wh, "--log", log, "--as-of", "2026-01-30"])
    assert daily["status"] == "SU" and daily["end_date_key"] == 20260130
    assert main(["daily", "--warehouse", wh, "--log", log, "--as-of", "2026-01-30"])["status"] == "SKIPPED"
    forced = main(["daily", "--warehouse", wh, "--log", log, "--as-of", "2026-01-30", "--force"])
    assert forced["status"] == "SU"
    assert main(["extend", "--warehouse", wh, "--log", log, "--calendar", "2026-01-31", "2026-02-02"])["days"] == 278
    assert main(["publish", "--warehouse", wh, "--log", log])["version"] == 1


def test_cli_refuses_a_folder_without_warehouse(spark, small, scratch):
    from sightline.__main__ import main

    with pytest.raises(Exception):
        main(["load", "--warehouse", f"{scratch}/missing", "--log", f"{small}/raw_logs.parquet"])
