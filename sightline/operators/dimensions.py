"""Self-growing dimensions: lookups, unseen members and stable surrogate keys.

A dimension maps a natural key (plate text, location id) to a surrogate key.
Members are only ever added.  Two spellings are one member when their match
keys are equal; when a stored dimension holds several members for one match
key, the smallest key wins every lookup, so a lookup never multiplies rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.keys import match_key, or_unknown
from sightline.operators.joins import BROADCAST_MAX_ROWS, HOT_SHARE, checked_broadcast, frequent_keys, left_lookup, rows_at_most
from sightline.operators.numbering import number_in_order


@dataclass(frozen=True)
class DimensionSpec:
    """Column names of one dimension and of its natural key in the log."""

    kind: str          # 'plate' or 'location'
    key: str           # surrogate key column of the dimension
    name: str          # natural-key spelling column of the dimension
    source: str        # natural-key column in the log

    @property
    def fact_key(self) -> str:
        return self.key


PLATE = DimensionSpec("plate", "plate_key", "plate_number", "plate")
LOCATION = DimensionSpec("location", "location_key", "location_id", "location")
SPECS = {PLATE.kind: PLATE, LOCATION.kind: LOCATION}


def canonical_members(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per match key of a non-NULL member: its smallest key and spelling.

    ``members`` counts the stored rows that share the match key.  NULL members
    are left out; they match nothing.
    """
    return (
        dim.where(F.col(spec.name).isNotNull())
        .groupBy(match_key(spec.name).alias("match_key"))
        .agg(
            F.min(spec.key).alias(spec.key),
            F.min_by(spec.name, spec.key).alias(spec.name),
            F.count(F.lit(1)).alias("members"),
        )
    )


def member_candidates(batch: DataFrame, specs: list[DimensionSpec], id_col: str = "id") -> DataFrame:
    """Distinct natural keys of a batch, for several dimensions in one pass.

    One row per (kind, match key) of a non-NULL value: the spelling on the
    lowest-id row, that id, and the number of rows, which also identifies hot
    keys for skew handling.  The batch is scanned once for all dimensions.

    Rows are first reduced to exact spellings, which needs numbers only and so
    hashes instead of sorting; the few spellings are then compared as text.
    """
    pairs = F.array(*[
        F.struct(F.lit(s.kind).alias("kind"), F.col(s.source).alias("spelling")) for s in specs
    ])
    exploded = batch.select(F.col(id_col).alias("_id"), F.explode(pairs).alias("_m")).select(
        "_id", "_m.kind", "_m.spelling"
    )
    spellings = exploded.where(F.col("spelling").isNotNull()).groupBy("kind", "spelling").agg(
        F.min("_id").alias("first_log_id"), F.count(F.lit(1)).alias("rows"))
    return spellings.groupBy("kind", match_key("spelling").alias("match_key")).agg(
        F.min_by("spelling", F.struct("first_log_id", "spelling")).alias("spelling"),
        F.min("first_log_id").alias("first_log_id"),
        F.sum("rows").alias("rows"),
    )


def unseen_members(candidates: DataFrame, dim: DataFrame | None, spec: DimensionSpec,
                   broadcast: bool | None = None) -> DataFrame:
    """Candidates of one kind whose match key no stored member has.

    Columns: match_key, the spelling under the dimension's name column, and
    first_log_id.  ``dim=None`` stands for an empty dimension.  ``broadcast``
    passes an already checked size decision; by default the size is checked.
    """
    mine = candidates.where(F.col("kind") == spec.kind)
    if dim is not None:
        known = canonical_members(dim, spec).select("match_key")
        side = checked_broadcast(known, dim) if broadcast is None else (F.broadcast(known) if broadcast else known)
        mine = mine.join(side, "match_key", "left_anti")
    return mine.select("match_key", F.col("spelling").alias(spec.name), "first_log_id")


def new_members(batch: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct natural keys of ``batch`` that ``dim`` does not know yet."""
    return unseen_members(member_candidates(batch, [spec]), dim, spec)


def dimension_stats(dim: DataFrame, spec: DimensionSpec) -> tuple[int, int]:
    """Stored row count and largest key (0 when empty), in one aggregate."""
    row = dim.agg(F.count(F.lit(1)), F.max(spec.key)).collect()[0]
    return int(row[0]), int(row[1] or 0)


def max_key(dim: DataFrame | None, spec: DimensionSpec) -> int:
    """The largest stored surrogate key, 0 for an empty dimension."""
    if dim is None:
        return 0
    value = dim.agg(F.max(spec.key)).collect()[0][0]
    return int(value) if value is not None else 0


def keyed_new_members(unseen: DataFrame, dim: DataFrame | None, spec: DimensionSpec) -> DataFrame:
    """New dimension rows: key = max stored key + rank of the match key.

    Ranks follow ascending code-point order of the match key, so the same
    batch against the same dimension always gets the same keys.
    """
    base = max_key(dim, spec)
    numbered = number_in_order(unseen, ["match_key"], spec.key, base)
    return numbered.select(spec.key, spec.name)


def grow_dimension(batch: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The whole dimension after adding every unseen member of ``batch``.

    Existing rows (duplicates and NULL members included) are unchanged; NULL is
    never inserted; growing twice with the same batch adds nothing.
    """
    added = keyed_new_members(new_members(batch, dim, spec), dim, spec)
    return dim.select(spec.key, spec.name).unionByName(added)


def hot_match_keys(candidates: DataFrame, spec: DimensionSpec, batch_rows: int) -> DataFrame:
    """Match keys holding at least ``HOT_SHARE`` of the batch's rows.

    At most ``1 / HOT_SHARE`` keys qualify, so the result may be broadcast.
    """
    # ceil keeps the bound exact: at most batch_rows / threshold <= 1 / HOT_SHARE keys.
    threshold = max(math.ceil(batch_rows * HOT_SHARE), 1)
    return candidates.where((F.col("kind") == spec.kind) & (F.col("rows") >= threshold)).select(
        F.col("match_key").alias("_mk")
    )


def lookup_key(df: DataFrame, dim: DataFrame, spec: DimensionSpec, hot_keys: DataFrame | None = None,
               salt_source: str = "id", broadcast_limit: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add the surrogate key of each row's natural key, or the unknown member.

    NULL text gives the unknown member; '' is an ordinary value.  Duplicate
    stored members resolve to the smallest key, so the row count never
    changes.  The dimension is broadcast when its stored size is checked to be
    small; otherwise the join shuffles and ``hot_keys`` are salted.  They are
    counted here if not given.
    """
    canon = canonical_members(dim, spec).select(F.col("match_key").alias("_mk"), F.col(spec.key).alias("_key"))
    small = rows_at_most(dim, broadcast_limit)
    keyed = df.withColumn("_mk", match_key(spec.source))
    hot = hot_keys.select("_mk") if hot_keys is not None else None if small else frequent_keys(keyed, "_mk")
    joined = left_lookup(keyed, canon, "_mk", salt_source=salt_source, hot_keys=hot, broadcast_dim=small)
    return joined.withColumn(spec.key, or_unknown("_key")).drop("_mk", "_key")


def lookup_date_key(df: DataFrame, dim_date: DataFrame, time_col: str = "created_at") -> DataFrame:
    """Add ``date_key`` of each row's local date, or the unknown member.

    The calendar is not extended: a date it lacks, or a NULL time, gives -100.
    The calendar holds one row per day, so it is broadcast.
    """
    days = dim_date.select(F.col("full_date").alias("_day"), F.col("date_key").alias("_dk"))
    joined = df.withColumn("_day", F.to_date(F.col(time_col))).join(F.broadcast(days), "_day", "left")
    return joined.withColumn("date_key", F.coalesce(F.col("_dk"), F.lit(-100)).cast("int")).drop("_day", "_dk")


# Dots, hyphens and Unicode white space: what different spellings of a plate differ in.
SPELLING_SIGNS = r"[.\-\p{IsWhite_Space}]"


def merged_members(dim_plate: DataFrame, facts: DataFrame) -> DataFrame:
    """``plate_key, plate_number, survivor_key`` of plates that another spelling takes the place of.

    Members whose capital letters and digits are equal are one plate.  The one with most facts
    stays, of equal ones that with the smallest key.  Members without any other sign than dots,
    hyphens and white space stay as they are, as do NULL ones.
    """
    counts = facts.groupBy("plate_key").agg(F.count(F.lit(1)).alias("_facts"))
    members = dim_plate.withColumn("_text", F.upper(F.regexp_replace("plate_number", SPELLING_SIGNS, ""))).where(F.col("_text") != "")
    sized = members.join(counts, "plate_key", "left")
    best = sized.groupBy("_text").agg(
        F.max_by("plate_key", F.struct(F.coalesce("_facts", F.lit(0)), -F.col("plate_key"))).alias("survivor_key"), F.count(F.lit(1)).alias("_members"))
    return members.join(best.where(F.col("_members") > 1), "_text").where(F.col("plate_key") != F.col("survivor_key")).select(
        "plate_key", "plate_number", "survivor_key")


def dimension_duplicates(dim_plate: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Natural keys held by two or more members, in either stored dimension."""
    parts = []
    for dim, spec in ((dim_plate, PLATE), (dim_location, LOCATION)):
        parts.append(
            dim.where(F.col(spec.name).isNotNull())
            .groupBy(match_key(spec.name).alias("match_key"))
            .agg(
                F.sort_array(F.collect_list(spec.key)).alias("member_keys"),
                F.count_distinct(spec.name).alias("spellings"),
                F.count(F.lit(1)).alias("_members"),
            )
            .where(F.col("_members") >= 2)
            .select(F.lit(spec.kind).alias("dimension"), "match_key", "member_keys", "spellings")
        )
    return parts[0].unionByName(parts[1])
