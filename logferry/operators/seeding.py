"""Seed the code catalog with record statuses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logferry.codes import CATALOG_KINDS, Status
from logferry.functions.ids import deterministic_guid

# Labels by status. The export requires this status, but catalogs predating the handshake lack it.
REQUIRED_STATUSES = {Status.CLAIMED: "Mark Sent"}


def seed_statuses(
    code_catalog: DataFrame, labels: Mapping[int, str], lang: str = "en"
) -> DataFrame:
    """Return the catalog with an entry, flagged as `added`, for each missing code in `labels`.

    Existing codes keep their GUID and labels, so seeding is idempotent.
    """
    label_map = F.create_map(
        *(F.lit(x) for code, text in labels.items() for x in (int(code), text))
    )
    labels_df = code_catalog.sparkSession.tvf.explode(label_map).toDF("code", "label")
    entries = labels_df.select(
        deterministic_guid("status", "code").alias("code_id"),
        F.lit(CATALOG_KINDS[Status]).alias("kind"),
        "code",
        F.array(F.struct(F.lit(lang).alias("lang"), "label")).alias("labels"),
        F.lit(True).alias("added"),
    )
    missing_entries = entries.join(code_catalog, ["kind", "code"], "left_anti")
    return code_catalog.withColumn("added", F.lit(False)).unionByName(missing_entries)
