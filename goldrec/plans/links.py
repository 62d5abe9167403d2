"""Jobs that relate individuals and providers: shared identifiers and same persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrec.operators import individual as ind
from goldrec.operators import provider as prov
from goldrec.operators.cells import drop_deleted
from goldrec.operators.nearest import nearest, on_sphere
from goldrec.plans import individual, provider
from goldrec.plans.tables import PARTY, PROVIDER
from goldrec.sinks.work import saved


def source_id_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source-system identifier with the records that carry it and their number."""
    people = individual.records(spark, tables_dir, cuts=("keys",)).select("row_key", "payload", ind.key_blocks(F.col("cut_keys")).alias("ids"))
    people = ind.with_fields(people, ["entity_id"]).select("row_key", "entity_id", F.inline("ids").alias("source", "source_id"))
    doctors = provider.records(spark, tables_dir, cuts=("ids",)).select(
        "row_key", "payload", prov.identifier_history(F.col("cut_ids"), carry_forward=False).alias("ids")
    )
    doctors = prov.with_fields(doctors, prov.identity_exprs()).select("row_key", "entity_id", F.explode("ids").alias("i")).select(
        "row_key", "entity_id", F.col("i.sourcename").alias("source"), F.col("i.sourceid").alias("source_id")
    )
    both = people.withColumn("table_name", F.lit(PARTY)).unionByName(doctors.withColumn("table_name", F.lit(PROVIDER)))
    key = ["table_name", "source", "source_id"]
    rows = saved(both.where("source <> '' AND source_id <> ''").dropDuplicates([*key, "row_key"]), "source-ids")
    # Counted apart and joined back: one identifier may be on very many records.
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("records"))
    return rows.join(counts, key).select(*key, "row_key", "entity_id", "records")


def calendar_date(text: Column) -> Column:
    """Date of ``year-month-day`` or ``month/day/year``, a time after a space ignored; else NULL."""
    iso = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: .*)?$"
    slashed = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: .*)?$"

    def parts(pattern: str, *order: int) -> Column:
        year, month, day = (F.regexp_extract(text, pattern, i) for i in order)
        return F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))

    return F.when(text.rlike(iso), parts(iso, 1, 2, 3)).when(text.rlike(slashed), parts(slashed, 3, 1, 2)).try_cast("date")


def ssn_digits(ssn: Column) -> Column:
    """The nine digits of a usable SSN; else NULL."""
    digits = F.regexp_replace(ssn, "[^0-9]", "")
    return F.when(F.length(digits) == 9, digits)


def link_by_ssn(providers: DataFrame, people: DataFrame) -> DataFrame:
    """For each provider the individual with the same SSN, by birth date where several have it.

    Both have ``row_key``, ``digits`` and ``born``, which may be NULL.
    Individuals are summed up by SSN and by SSN and date before they meet the
    providers, so an SSN shared by very many records makes no pairs.
    """
    people = people.where("digits IS NOT NULL")
    anyone = people.groupBy("digits").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("row_key").alias("first"), F.min_by("born", "row_key").alias("first_born")
    )
    same_day = people.where("born IS NOT NULL").groupBy("digits", "born").agg(F.min("row_key").alias("agreeing"))
    found = providers.join(anyone, "digits", "left").join(same_day, ["digits", "born"], "left")
    agree = F.when(F.col("agreeing").isNotNull(), True).when(F.col("born").isNotNull() & F.col("first_born").isNotNull(), False)
    return found.select(
        "row_key", F.coalesce("agreeing", "first").alias("individual_row_key"),
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), agree.alias("birth_dates_agree"),
    )


def provider_individual_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers linked to the individual record of the same person."""
    people = ind.with_fields(individual.records(spark, tables_dir).select("row_key", "payload"), ["ssn", "birth_date_text"])
    people = people.select("row_key", ssn_digits(F.col("ssn")).alias("digits"), calendar_date(F.col("birth_date_text")).alias("born"))
    doctors = provider.provider_identity(spark, tables_dir)
    doctors = doctors.select("row_key", ssn_digits(F.col("ssn")).alias("digits"), calendar_date(F.col("birth_date")).alias("born"))
    return link_by_ssn(doctors, people)


def coordinate(text: Column, most: int) -> Column:
    """Degrees of a plain decimal number from -``most`` to ``most``, outer spaces ignored; else NULL."""
    degrees = F.when(F.trim(text).rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), F.trim(text).try_cast("double"))
    return F.when(degrees.between(-most, most), degrees)


def with_point(rows: DataFrame) -> DataFrame:
    """``row_key`` and ``point`` of the rows whose ``latitude`` and ``longitude`` are usable."""
    places = rows.select("row_key", coordinate(F.col("latitude"), 90).alias("lat"), coordinate(F.col("longitude"), 180).alias("lon"))
    return places.where("lat IS NOT NULL AND lon IS NOT NULL").select("row_key", on_sphere(F.col("lat"), F.col("lon")).alias("point"))


def individual_nearest_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from each individual's mailing address to the nearest practice location, deleted records left out."""
    people = individual.records(spark, tables_dir, without_status="Deleted").select("row_key", "payload")
    people = saved(with_point(ind.with_fields(people, ["latitude", "longitude"])), "addresses")
    doctors = drop_deleted(provider.records(spark, tables_dir, cuts=("roles",)))
    roles = doctors.select("row_key", F.explode(prov.role_structs(F.col("cut_roles"), False)).alias("role"))
    places = with_point(roles.select("row_key", "role.latitude", "role.longitude"))
    found = nearest(people, places.withColumnRenamed("row_key", "target"))
    return people.join(found, "point", "left").select("row_key", "distance_km", F.col("target").alias("provider_row_key"))
