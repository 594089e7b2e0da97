"""What the next load would do, computed without writing anything.

Each preview pairs the stored warehouse with the candidates the load would
derive from the sources, using the same keys and change rules as the load
itself, so a data team can inspect inserts, overwrites, conflicts and lost
changes before running it.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomhouse.functions import is_done, report_period, take_if_changed, value_changed
from loomhouse.operators.merge import assign_surrogate_ids, matched_pairs, merge_conflicts, new_rows
from loomhouse.operators.skew import salted_join
from loomhouse.plans.conform import COMPARED, keyed_orders, person_candidates, product_candidates, product_records
from loomhouse.plans.dimensions import DIMENSION_OF_ROLE, PRODUCT_KEYS, person_keys, person_tracked
from loomhouse.plans.facts import FACT_KEYS, LOOKUPS, keyed_members, resolve_orders, stage_orders
from loomhouse.schemas import REVENUE, person_columns
from loomhouse.sources.tables import Tables


def _any_null(cols: list[str]) -> F.Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


# --- persons ---------------------------------------------------------------

def new_people(t: Tables, role: str) -> DataFrame:
    """Person candidates the next load inserts: NULL key, or key not stored."""
    cands = person_candidates(t, role)
    return (new_rows(t[DIMENSION_OF_ROLE[role]], cands, person_keys(role))
            .withColumn("null_key", _any_null(person_keys(role))))


def changed_people(t: Tables, role: str) -> DataFrame:
    """Members whose address or email the next load overwrites."""
    address, email = person_tracked(role)
    pairs = matched_pairs(t[DIMENSION_OF_ROLE[role]], person_candidates(t, role), person_keys(role))
    changed = value_changed(F.col(address), F.col("new_" + address)) | \
        value_changed(F.col(email), F.col("new_" + email))
    return pairs.where(changed).select(
        f"{role}_id", F.col(address).alias("old_address"),
        take_if_changed(F.col(address), F.col("new_" + address)).alias("new_address"),
        F.col(email).alias("old_email"),
        take_if_changed(F.col(email), F.col("new_" + email)).alias("new_email"))


def person_key_conflicts(t: Tables, role: str) -> DataFrame:
    """Person keys shared by several candidates (NULL keys excluded)."""
    return merge_conflicts(t[DIMENSION_OF_ROLE[role]], person_candidates(t, role), person_keys(role))


# --- products ----------------------------------------------------------------

def new_products(t: Tables) -> DataFrame:
    return new_rows(t["d_products"], product_candidates(t), PRODUCT_KEYS).select(
        "product_source", "product_name", "product_description", "product_type", "product_price",
        "product_craftsmans")


def repriced_products(t: Tables) -> DataFrame:
    pairs = matched_pairs(t["d_products"], product_candidates(t), PRODUCT_KEYS)
    return (pairs.where(value_changed(F.col("product_price"), F.col("new_product_price")))
            .select("product_id", F.col("product_price").alias("old_price"),
                    F.col("new_product_price").alias("new_price")))


def product_key_conflicts(t: Tables) -> DataFrame:
    return merge_conflicts(t["d_products"], product_candidates(t), PRODUCT_KEYS).select(
        *PRODUCT_KEYS, "candidates", "in_target")


def product_lookup_double_matches(t: Tables) -> DataFrame:
    """Source products the order lookup resolves to two or more members."""
    cands = product_candidates(t).where(~_any_null(
        ["product_name", "product_description", "product_price", "product_craftsmans"]))
    dim = t["d_products"]
    cond = None
    compared = ["product_source", "product_craftsmans", *COMPARED["product"]]
    for a in compared:
        term = cands[a] == dim[a]
        cond = term if cond is None else cond & term
    keys = ["product_source", "product_name", "product_description", "product_type",
            "product_price", "product_craftsmans"]
    return (cands.join(dim.select("product_id", *[F.col(a) for a in compared]),
                       cond)
            .groupBy(*[cands[k] for k in keys])
            .agg(F.count(F.lit(1)).alias("matches"), F.collect_list("product_id").alias("product_ids"))
            .where(F.col("matches") >= 2))


# --- facts -------------------------------------------------------------------

def new_facts(t: Tables) -> DataFrame:
    return new_rows(t["f_orders"], stage_orders(t), FACT_KEYS).select(
        *FACT_KEYS, "order_completion_date", "order_status")


def changed_facts(t: Tables) -> DataFrame:
    pairs = matched_pairs(t["f_orders"], stage_orders(t), FACT_KEYS)
    st, dt = "order_status", "order_completion_date"
    changed = value_changed(F.col(st), F.col("new_" + st)) | value_changed(F.col(dt), F.col("new_" + dt))
    return pairs.where(changed).select(
        "order_id", F.col(st).alias("old_status"),
        take_if_changed(F.col(st), F.col("new_" + st)).alias("new_status"),
        F.col(dt).alias("old_completion_date"),
        take_if_changed(F.col(dt), F.col("new_" + dt)).alias("new_completion_date"))


def fact_key_conflicts(t: Tables) -> DataFrame:
    return merge_conflicts(t["f_orders"], stage_orders(t), FACT_KEYS).select(
        *FACT_KEYS, "candidates", "in_target")


def _null_moves(pairs: DataFrame, table: str, id_col: str, columns: list[str]) -> DataFrame:
    # One row per column, so that the pairs are computed once.
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("old_value"),
                                F.col("new_" + c).cast("string").alias("new_value")) for c in columns])
    return (pairs.select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"), F.inline(values))
            .where(F.col("old_value").isNull() != F.col("new_value").isNull()))


def lost_null_changes(t: Tables) -> DataFrame:
    """Matched values the source moved to or from NULL, which loads ignore."""
    parts = [_null_moves(matched_pairs(t["f_orders"], stage_orders(t), FACT_KEYS), "f_orders",
                         "order_id", ["order_status", "order_completion_date"])]
    for role in ("craftsman", "customer"):
        table = DIMENSION_OF_ROLE[role]
        pairs = matched_pairs(t[table], person_candidates(t, role), person_keys(role))
        parts.append(_null_moves(pairs, table, f"{role}_id", person_tracked(role)))
    parts.append(_null_moves(matched_pairs(t["d_products"], product_candidates(t), PRODUCT_KEYS),
                             "d_products", "product_id", ["product_price"]))
    # Several candidates can match one row: it still is one lost change.
    return (_union(parts).groupBy("table_name", "row_id", "column_name")
            .agg(F.min("old_value").alias("old_value"), F.min("new_value").alias("new_value")))


def null_key_reinserts(t: Tables) -> DataFrame:
    """Distinct candidates per load with a NULL merge key: inserted on every run."""
    rows = [
        ("d_craftsmans", person_candidates(t, "craftsman"), person_keys("craftsman")),
        ("d_customers", person_candidates(t, "customer"), person_keys("customer")),
        ("d_products", product_candidates(t), PRODUCT_KEYS),
        ("f_orders", stage_orders(t), FACT_KEYS),
    ]
    return _union([df.agg(F.count_if(_any_null(keys)).alias("rows_per_run"))
                   .select(F.lit(name).alias("table_name"), "rows_per_run")
                   for name, df, keys in rows])


def _change_summary(target: DataFrame, cands: DataFrame, keys: list[str], tracked: list[str],
                    id_col: str, name: str) -> DataFrame:
    inserted = new_rows(target, cands, keys).agg(F.count(F.lit(1))).scalar()
    pairs = matched_pairs(target, cands, keys)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | value_changed(F.col(c), F.col("new_" + c))
    per_member = pairs.groupBy(id_col).agg(F.bool_or(changed).alias("_changed"))
    members = (target.select(id_col).join(per_member, id_col, "left")
               .agg(F.struct(F.count_if(F.col("_changed")).alias("updated"),
                             F.count_if(~F.col("_changed")).alias("unchanged"),
                             F.count_if(F.col("_changed").isNull()).alias("target_only")))
               .scalar())
    return target.sparkSession.range(1).select(
        F.lit(name).alias("table_name"), inserted.alias("inserted"),
        *[members.getField(c).alias(c) for c in ("updated", "unchanged", "target_only")])


def dimension_change_summary(t: Tables) -> DataFrame:
    return _union([
        _change_summary(t["d_craftsmans"], person_candidates(t, "craftsman"),
                        person_keys("craftsman"), person_tracked("craftsman"), "craftsman_id",
                        "d_craftsmans"),
        _change_summary(t["d_customers"], person_candidates(t, "customer"),
                        person_keys("customer"), person_tracked("customer"), "customer_id",
                        "d_customers"),
        _change_summary(t["d_products"], product_candidates(t), PRODUCT_KEYS, ["product_price"],
                        "product_id", "d_products"),
    ])


def assign_craftsman_ids(t: Tables) -> DataFrame:
    """New craftsman candidates with the surrogate ids the load gives them."""
    fresh = new_people(t, "craftsman").drop("null_key")
    return assign_surrogate_ids(fresh, t["d_craftsmans"], "craftsman_id",
                                person_columns("craftsman")).select(
        *person_columns("craftsman"), "craftsman_id")


def current_max_ids(t: Tables) -> DataFrame:
    specs = [("d_craftsmans", "craftsman_id"), ("d_customers", "customer_id"),
             ("d_products", "product_id"), ("f_orders", "order_id"),
             ("craft_market_orders", "product_id"), ("craft_market_orders", "order_id")]
    return _union([t[table].agg(F.coalesce(F.max(col), F.lit(0)).cast("bigint").alias("max_id"))
                   .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "max_id")
                   for table, col in specs])


def price_restatement_impact(t: Tables) -> DataFrame:
    """Done revenue per craftsman and month at old and new product prices."""
    repriced = repriced_products(t)
    facts = t["f_orders"].where(is_done()).select("product_id", "craftsman_id", "order_created_date")
    return (facts.join(repriced, "product_id")
            .groupBy("craftsman_id", report_period("order_created_date").alias("report_period"))
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.sum("old_price").cast(REVENUE).alias("old_revenue"),
                 F.sum("new_price").cast(REVENUE).alias("new_revenue"))
            .withColumn("delta", (F.col("new_revenue") - F.col("old_revenue")).cast("decimal(26,2)")))


def _resolved_rows(t: Tables) -> DataFrame:
    return resolve_orders(keyed_orders(t), t["d_craftsmans"], t["d_customers"], t["d_products"])


def collapsed_same_day_orders(t: Tables) -> DataFrame:
    """Fact keys that two or more source order rows merge into."""
    r = _resolved_rows(t).select(
        "source_no", "source_order_id", F.col("sk_craftsman").alias("craftsman_id"),
        F.col("sk_customer").alias("customer_id"), "order_created_date",
        F.col("sk_product").alias("product_id"), "order_status", "order_completion_date")
    return (r.where(~_any_null(FACT_KEYS)).groupBy(*FACT_KEYS)
            .agg(F.count_distinct("source_no", "source_order_id").alias("source_rows"),
                 F.count_distinct(F.struct("order_status", "order_completion_date"))
                 .alias("distinct_states"))
            .where(F.col("source_rows") >= 2))


def unresolved_orders(t: Tables) -> DataFrame:
    """Source order rows dropped by the fact load, with the failing lookups.

    Each lookup is an existence test against the distinct join keys of its
    dimension, so an order is never multiplied while being checked.
    """
    out = keyed_orders(t)
    flags = []
    for name, table in [("craftsman", "d_craftsmans"), ("customer", "d_customers"), ("product", "d_products")]:
        on, marker = LOOKUPS[name], f"_found_{name}"
        keys = keyed_members(t[table], name).select(*[F.col(b).alias(f"_{name}_{b}") for b in on.values()]).distinct() \
            .withColumn(marker, F.lit(True))
        if name == "craftsman":
            # One craftsman may own a large share of the orders.
            out = salted_join(out, keys, {a: f"_{name}_{b}" for a, b in on.items()}, "left",
                              salt_by=["source_no", "source_order_id"])
        else:
            out = out.join(keys, [out[a] == keys[f"_{name}_{b}"] for a, b in on.items()], "left")
        out = out.drop(*[f"_{name}_{b}" for b in on.values()])
        flags.append((name, marker))
    missing = {name: F.col(marker).isNull() for name, marker in flags}
    return (out.where(missing["craftsman"] | missing["customer"] | missing["product"])
            .select("source_no", "source_order_id",
                    missing["craftsman"].alias("missing_craftsman"),
                    missing["customer"].alias("missing_customer"),
                    missing["product"].alias("missing_product")))


def tagged_source_products(t: Tables) -> DataFrame:
    """Distinct tagged products with the number of source order rows showing each."""
    return (product_records(t)
            .groupBy("product_source", "product_name", "product_description", "product_type",
                     "product_price", "product_craftsmans")
            .agg(F.count_if(F.col("is_order_row")).alias("order_rows")))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def _job(fn, *args):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return fn(Tables.at(spark, base), *args)
    job.__doc__ = fn.__doc__
    return job


new_craftsmen_job = _job(new_people, "craftsman")
new_customers_job = _job(new_people, "customer")
changed_craftsmen_job = _job(changed_people, "craftsman")
changed_customers_job = _job(changed_people, "customer")
craftsman_key_conflicts_job = _job(person_key_conflicts, "craftsman")
customer_key_conflicts_job = _job(person_key_conflicts, "customer")
new_products_job = _job(new_products)
repriced_products_job = _job(repriced_products)
product_key_conflicts_job = _job(product_key_conflicts)
product_lookup_double_matches_job = _job(product_lookup_double_matches)
new_facts_job = _job(new_facts)
changed_facts_job = _job(changed_facts)
fact_key_conflicts_job = _job(fact_key_conflicts)
lost_null_changes_job = _job(lost_null_changes)
null_key_reinserts_job = _job(null_key_reinserts)
dimension_change_summary_job = _job(dimension_change_summary)
assign_surrogate_ids_job = _job(assign_craftsman_ids)
current_max_ids_job = _job(current_max_ids)
price_restatement_impact_job = _job(price_restatement_impact)
collapsed_same_day_orders_job = _job(collapsed_same_day_orders)
unresolved_orders_job = _job(unresolved_orders)
tagged_source_products_job = _job(tagged_source_products)
