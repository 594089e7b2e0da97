"""Person identities across sources.

Records are the distinct person tuples of all sources, per role. Two records
are linked when their emails match ignoring case and surrounding blanks, or
their trimmed names and birthdays match; identities are the connected
components of these links, named by the smallest record key they contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.operators.graph import connected_components
from loomhouse.plans.conform import PERSON_SOURCES
from loomhouse.schemas import person_columns
from loomhouse.sources.store import materialize
from loomhouse.sources.tables import Tables


def person_records(t: Tables) -> DataFrame:
    parts = []
    for role, tables in PERSON_SOURCES.items():
        name, address, birthday, email = person_columns(role)
        for _, table in tables:
            parts.append(t[table].select(F.lit(role).alias("role"), F.col(name).alias("name"),
                                         F.col(address).alias("address"),
                                         F.col(birthday).alias("birthday"), F.col(email).alias("email")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def record_key() -> F.Column:
    """role|name|birthday|email with NULL as empty."""
    return F.concat_ws("|", F.col("role"), F.coalesce(F.col("name"), F.lit("")),
                       F.coalesce(F.col("birthday").cast("string"), F.lit("")),
                       F.coalesce(F.col("email"), F.lit("")))


def person_identity_clusters(t: Tables) -> DataFrame:
    # Records feed the labels, both kinds of links and the final join: write them once.
    records = materialize(person_records(t).withColumn("record_key", record_key())
                          .withColumn("node", F.to_json(F.struct("role", "name", "address", "birthday",
                                                                 "email"))), "identity-records")
    by_email = records.where(F.col("email").isNotNull()).select(
        "node", F.concat_ws("|", F.lit("e"), F.col("role"), F.lower(F.trim(F.col("email")))).alias("key"))
    by_person = records.where(F.col("name").isNotNull() & F.col("birthday").isNotNull()).select(
        "node", F.concat_ws("|", F.lit("p"), F.col("role"), F.trim(F.col("name")),
                            F.col("birthday").cast("string")).alias("key"))
    edges = by_email.unionByName(by_person)
    labels = records.select("node", F.col("record_key").alias("label"))
    comps = connected_components(labels, edges)
    return (records.join(comps, "node")
            .select("role", "name", "address", "birthday", "email", "record_key",
                    F.col("component").alias("cluster_id")))


def person_identity_clusters_job(spark: SparkSession, base: str) -> DataFrame:
    """Identity clusters of the person records in the sources under ``base``."""
    return person_identity_clusters(Tables.at(spark, base))
