"""The full history keyed in one plan, without writing a warehouse.

Reports over "every log row loaded in one run into an empty warehouse" need
the same keys a full-history load assigns.  This builds them with the same
operators: both dimensions are numbered from the log's distinct match keys
(materialized once), and the facts are a lazy plan over the log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.calendar import DEFAULT_FISCAL_OFFSET
from sightline.operators.dates import date_dimension
from sightline.operators.dimensions import (
    LOCATION, PLATE, hot_match_keys, keyed_new_members, member_candidates, unseen_members,
)
from sightline.operators.facts import key_batch, load_facts
from sightline.session import materialize


@dataclass
class History:
    facts: DataFrame
    dim_date: DataFrame
    dim_plate: DataFrame
    dim_location: DataFrame


def keyed_history(raw: DataFrame, calendar: tuple[str, str], fiscal_offset: int = DEFAULT_FISCAL_OFFSET,
                  process_id: int = 1) -> History:
    """Facts of the whole log, all active, keyed as one load into an empty warehouse."""
    dim_date = date_dimension(raw.sparkSession, calendar[0], calendar[1], fiscal_offset)
    candidates = materialize(member_candidates(raw, [PLATE, LOCATION]), "candidates")
    plate_rows = int(candidates.where(F.col("kind") == PLATE.kind).agg(F.sum("rows")).collect()[0][0] or 0)
    dims = {}
    for spec in (PLATE, LOCATION):
        dims[spec.kind] = keyed_new_members(unseen_members(candidates, None, spec), None, spec)
    keyed = key_batch(
        raw, dim_date, dims[PLATE.kind], dims[LOCATION.kind],
        hot_plates=hot_match_keys(candidates, PLATE, plate_rows),
        hot_locations=hot_match_keys(candidates, LOCATION, plate_rows),
    )
    facts = load_facts(keyed, process_id, is_active=True)
    return History(facts, dim_date, dims[PLATE.kind], dims[LOCATION.kind])
