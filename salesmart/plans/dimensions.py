"""Insert-only dimensions with stable surrogate keys.

A load finds the stage's members, keeps those not yet stored (left anti join on
the natural key) and numbers them after the stored maximum.  Stored ids and
names never change, so reloading the same stage adds nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.periods import ntz
from salesmart.operators.joins import anti_join_new_keys
from salesmart.operators.keys import assign_surrogate_keys, max_id


def _usable_id(c="counterparty_id"):
    return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")


def counterparty_members(stage: DataFrame) -> DataFrame:
    """Distinct usable source ids of a stage with their naming-rule name, in one pass.

    Per (id, month) the smallest name is kept; per id the name of the latest month
    that has one (``max_by`` skips months whose ordering value is NULL, so months
    without a name do not count).  Ids whose names are all NULL keep a NULL name.
    """
    per_month = stage.where(_usable_id()).groupBy("counterparty_id", "load_date").agg(
        F.min("counterparty").alias("name"))
    named_month = F.when(F.col("name").isNotNull(), F.col("load_date"))
    return per_month.groupBy(F.col("counterparty_id").alias("source_id")).agg(
        F.max_by("name", named_month).alias("name"))


def load_dim_counterparty(stage: DataFrame, dim: DataFrame | None, now: datetime) -> DataFrame:
    """New counterparty members of ``stage`` with ids after the stored ones.

    Returns only the rows to append; a stored member is never renamed.
    """
    new = anti_join_new_keys(counterparty_members(stage), dim, ["source_id"])
    keyed = assign_surrogate_keys(new, ["source_id"], start_after=max_id(dim))
    return keyed.select("id", "source_id", "name", ntz(now).alias("ts"))


def load_dim_division(stage: DataFrame, dim: DataFrame | None, now: datetime) -> DataFrame:
    """New division names: exact text, NULL and '' left out (a single space is a member)."""
    members = stage.where(F.col("division").isNotNull() & (F.col("division") != "")).select(
        F.col("division").alias("name")
    ).distinct()
    new = anti_join_new_keys(members, dim, ["name"])
    keyed = assign_surrogate_keys(new, ["name"], start_after=max_id(dim))
    return keyed.select("id", "name", ntz(now).alias("ts"))


def load_dim_country(stage: DataFrame, dim: DataFrame | None, now: datetime) -> DataFrame:
    """New (country, code) pairs, NULL equal to NULL; the all-NULL pair is not a member."""
    members = stage.where(F.col("country").isNotNull() | F.col("country_code").isNotNull()).select(
        F.col("country").alias("name"), F.col("country_code").alias("code")
    ).distinct()
    new = anti_join_new_keys(members, dim, ["name", "code"], null_safe=True)
    keyed = assign_surrogate_keys(new, ["name", "code"], start_after=max_id(dim))
    return keyed.select("id", "name", "code", ntz(now).alias("ts"))
