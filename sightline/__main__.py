"""Command-line front end for scheduled runs.

    spark-submit -m sightline init    --warehouse W --calendar 2025-05-01 2026-01-31 [--seed FOLDER]
    spark-submit -m sightline ingest  --warehouse W --log L --captures C --files F
    spark-submit -m sightline load    --warehouse W --log L [--take-over]
    spark-submit -m sightline daily   --warehouse W --log L --as-of 2026-01-15 [--start D --end D] [--force]
    spark-submit -m sightline monthly --warehouse W --log L --as-of 2026-01-15 [--force]
    spark-submit -m sightline quarantine --warehouse W --captures ALL --files F
    spark-submit -m sightline compact --warehouse W --log L --into W2
    spark-submit -m sightline extend  --warehouse W --log L --calendar 2026-02-01 2026-12-31
    spark-submit -m sightline merge   --warehouse W --log L
    spark-submit -m sightline erase   --warehouse W --log L --plate 51K-000.07 [--plate 51K-00007]
    spark-submit -m sightline publish --warehouse W --log L

Each command runs one job and prints its result as one JSON line.  A
scheduler (cron, an orchestrator) decides when.  A load stops if another one is under way.
"""

from __future__ import annotations

import argparse
import dataclasses
import json

from sightline.operators.dimensions import PLATE
from sightline.plans import corrections, loads, refresh
from sightline.plans.compaction import compact_warehouse
from sightline.plans.ingest import ingest_captures, quarantine_orphans
from sightline.plans.publish import publish
from sightline.plans.warehouse import Warehouse
from sightline.session import build_session
from sightline.sources.schemas import CAPTURE_FILES, CAPTURES
from sightline.sources.tables import InputFolder, read_table


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sightline")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("init", "ingest", "quarantine", "load", "daily", "monthly", "compact", "extend", "merge", "erase", "publish"):
        c = sub.add_parser(name)
        c.add_argument("--warehouse", required=True)
        c.add_argument("--log", action="append", default=[], help="read-only log table (repeatable)")
        c.add_argument("--zone", default="Asia/Ho_Chi_Minh")
        if name in ("init", "extend"):
            c.add_argument("--calendar", nargs=2, required=True, metavar=("BEGIN", "END"))
        if name == "load":
            c.add_argument("--take-over", action="store_true", help="give up a load that lost its driver")
        if name == "erase":
            c.add_argument("--plate", action="append", required=True, help="a spelling of the plate (repeatable)")
        if name == "init":
            c.add_argument("--seed", help="folder with dim_plate, dim_location, ctrl_process to start from")
        if name in ("ingest", "quarantine"):
            c.add_argument("--captures", required=True)
            c.add_argument("--files", required=True)
        if name == "compact":
            c.add_argument("--into", required=True, help="unused folder for the copy")
        if name in ("daily", "monthly"):
            c.add_argument("--as-of", required=True)
            c.add_argument("--force", action="store_true")
        if name == "daily":
            c.add_argument("--start")
            c.add_argument("--end")
    return p


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "init":
        seed = InputFolder(spark, args.seed) if args.seed else None
        Warehouse.create(
            spark, args.warehouse, tuple(args.calendar),
            dim_plate=seed.dim_plate() if seed else None, dim_location=seed.dim_location() if seed else None,
            ledger=seed.ctrl_process() if seed else None, log_sources=args.log, zone=args.zone,
        )
        result = {"command": "init", "warehouse": args.warehouse}
    else:
        wh = Warehouse.open(spark, args.warehouse, args.log, args.zone)
        if args.command == "ingest":
            rows = ingest_captures(wh, read_table(spark, args.captures, CAPTURES),
                                   read_table(spark, args.files, CAPTURE_FILES))
            result = {"command": "ingest", "appended": rows.count()}
        elif args.command == "quarantine":
            quarantine_orphans(wh, read_table(spark, args.captures, CAPTURES), read_table(spark, args.files, CAPTURE_FILES))
            result = {"command": "quarantine", "files": wh.read_quarantine().count()}
        elif args.command == "compact":
            result = {"command": "compact", "warehouse": compact_warehouse(wh, args.into).root}
        elif args.command == "load":
            result = dataclasses.asdict(loads.incremental_load(wh, take_over=args.take_over))
        elif args.command == "extend":
            corrections.extend_calendar(wh, *args.calendar)
            result = {"command": "extend", "days": wh.read_dim_date().count()}
        elif args.command == "merge":
            corrections.merge_plate_spellings(wh)
            result = {"command": "merge", "plates": wh.read_dim(PLATE).count()}
        elif args.command == "erase":
            corrections.erase_plate(wh, args.plate)
            folders = [f"{wh.path(row.table_name)}/{row.folder}" for row in corrections.superseded_folders(wh).collect()]
            result = {"command": "erase", "removable": folders}
        elif args.command == "publish":
            result = {"command": "publish", "version": publish(wh)}
        elif args.command == "daily":
            result = dataclasses.asdict(refresh.refresh_daily(wh, args.as_of, args.start, args.end, args.force))
        else:
            result = dataclasses.asdict(refresh.refresh_monthly(wh, args.as_of, args.force))
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main()
