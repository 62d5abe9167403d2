"""Provider records turned around: one row for each organisation that their roles name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrec.operators.cells import drop_deleted
from goldrec.plans.provider import golden_records, records
from goldrec.sinks.files import counted, write_parquet
from goldrec.sinks.work import discard, new_path, released, saved

LOCATION = ("address_line_1", "city", "zip", "state", "country")


def organization_roles(providers: DataFrame) -> DataFrame:
    """One row per role with an organisation id: ``row_key`` and what the role itself says.

    ``providers`` are usable records with ``row_key`` and ``payload``.
    """
    own = golden_records(providers, carry_forward=False)
    return own.select("row_key", F.inline("address")).where("organization_id <> ''")


def organizations(roles: DataFrame) -> DataFrame:
    """Name, tax ids, and numbers of providers and locations of each organisation.

    The name is the one most roles state, the smallest of equals, and NULL if
    none does.  Tax ids of type SSN belong to persons and are left out.  All
    figures are combined in each task first, so an organisation that a third of
    all roles name makes no task large.
    """
    stated = roles.where("organization_name <> ''").groupBy("organization_id", "organization_name").count()
    name = stated.groupBy("organization_id").agg(F.min_by("organization_name", F.struct(-F.col("count"), "organization_name")).alias("organization_name"))
    taxed = (F.col("tax_id") != "") & (F.col("tax_type") != "SSN")
    figures = roles.groupBy("organization_id").agg(
        F.count_distinct(F.nullif("organization_name", F.lit(""))).alias("names"),
        F.array_sort(F.collect_set(F.when(taxed, F.col("tax_id")))).alias("tax_ids"),
        F.count_distinct("row_key").alias("providers"),
        F.count_distinct(F.when(F.concat(*LOCATION) != "", F.struct(*LOCATION))).alias("locations"),
    )
    return figures.join(name, "organization_id", "left").select("organization_id", "organization_name", "names", "tax_ids", "providers", "locations")


def run_organization_directory(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Write ``<out_dir>/organizations`` and ``<out_dir>/roster``, each organisation's
    provider row keys once each; both appear together.  Deleted records are left
    out.  Fails if ``out_dir`` exists; returns counts."""
    roles = saved(organization_roles(drop_deleted(records(spark, tables_dir))), "roles")
    directory, obs = counted(organizations(roles), "organizations")
    roster, robs = counted(roles.select("organization_id", "row_key").distinct(), "roster")
    with released(spark, out_dir) as folder:
        write_parquet(directory, f"{folder}/organizations")
        write_parquet(roster, f"{folder}/roster")
    discard(roles)
    return {"organizations": obs.get["rows"], "roster": robs.get["rows"]}


def organization_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directory of all organisations in the provider cell table."""
    out = new_path(spark, "organization_directory")
    run_organization_directory(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/organizations")
