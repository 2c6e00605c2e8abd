"""Enrich rows with the host and application name of each process."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from tickwire.scale.joins import skew_aware_join
from tickwire.schemas import EMITTER_KEY


def get_latest_registrations(emitters: DataFrame) -> DataFrame:
    """Return `host` and `app_name` from each emitter's latest registration, even if they are null."""
    latest = max_by(struct("host", "app_name"), "registration_id").alias("latest")
    return emitters.groupBy(*EMITTER_KEY).agg(latest).select(*EMITTER_KEY, "latest.*")


def attach_identity(df: DataFrame, emitters: DataFrame | None) -> DataFrame:
    """Add `host` (null if unknown), `app_name` (empty if unknown) and whether the emitter is `registered`."""
    if emitters is None:
        return with_fixed_identity(df).withColumn("registered", lit(False))
    registrations = get_latest_registrations(emitters).withColumn(
        "registered", lit(True)
    )
    return skew_aware_join(df, registrations, EMITTER_KEY, "left").fillna(
        {"app_name": "", "registered": False}
    )


def with_fixed_identity(
    df: DataFrame, host: str | None = None, app_name: str = ""
) -> DataFrame:
    """Add constant `host` and `app_name` columns, e.g. for metrics from a single process."""
    return df.withColumns({"host": lit(host).cast("string"), "app_name": lit(app_name)})
