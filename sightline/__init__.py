"""sightline: an incremental star-schema warehouse for plate sightings on Spark.

An append-only log of sightings (a plate read by a camera at a location) is
loaded run by run into a fact table keyed by a generated calendar dimension and
two self-growing dimensions with stable surrogate keys.  Daily and monthly
counts are kept current from the facts.  Every step is a DataFrame plan; the
warehouse itself is a folder of Parquet tables whose visibility is governed by
an append-only run ledger.
"""

from sightline.functions.keys import UNKNOWN_KEY

__all__ = ["UNKNOWN_KEY"]
