"""Helpers for reading a landing table whose older rows have been archived."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spikesieve.operators.cleaning import clean_logs, get_rejected_logs
from spikesieve.operators.scoring import flag_readings
from spikesieve.rules import DEFAULT_RULES, FlagRules
from spikesieve.schemas import FLAGS
from spikesieve.sources.landing_table import LandingTable


def read_logs_with_context(landing: LandingTable) -> DataFrame:
    """Return unarchived rows plus the archived rows their windows need, marked ``is_context``."""
    active_df = landing.read().withColumn("is_context", lit(False))
    if landing.cutoff() is None:
        return active_df
    return active_df.unionByName(landing.context().withColumn("is_context", lit(True)))


def build_tier_inventory(
    landing: LandingTable, rules: FlagRules = DEFAULT_RULES
) -> DataFrame:
    """Return the storage ``tier`` of each ``log_id``, with flags for the unarchived readings.

    Flags are computed only from the landing table and its context rows.
    """
    flagged_df = flag_readings(
        clean_logs(read_logs_with_context(landing)), rules
    ).filter("NOT is_context")
    active_df = flagged_df.select("log_id", *FLAGS).unionByName(
        get_rejected_logs(landing.read()).select("log_id"), allowMissingColumns=True
    )
    context_df = landing.context().select("log_id", lit(True).alias("is_context"))
    archived_df = landing.archived().select("log_id", lit("archive").alias("tier"))
    return (
        archived_df.join(context_df, "log_id", "left")
        .unionByName(
            active_df.withColumn("tier", lit("landing")), allowMissingColumns=True
        )
        .fillna({"is_context": False})
    )
