"""Populate the fact table's placeholder columns with partner and master data foreign keys.

A load resets the placeholders of the facts it writes, so these jobs run after it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.functions.cells import fold_code
from starflow.functions.keys import business_key, key_month
from starflow.functions.tax_ids import company_root
from starflow.model import DISTRIBUTORS, FACTS, PRODUCTS, RESELLERS
from starflow.operators.joins import join_range_partitioned, lookup_join
from starflow.plans.star import with_attributes
from starflow.runtime.scratch import materialize
from starflow.sinks.warehouse import (
    MONTH_COLUMN,
    Draft,
    Snapshot,
    Warehouse,
    collect_key_months,
)


def fill_partner_ids(sales: DataFrame, warehouse: Warehouse) -> Snapshot:
    """Set the reseller and distributor foreign keys on the facts of loaded current ``sales``.

    id_revenda and id_dist are widened to 64 bits to match the surrogate keys they reference.
    """
    draft = warehouse.begin("partners")
    resellers = draft.read(RESELLERS.name).select("cnpj_revenda", "drevenda_key")
    ids = lookup_join(_with_distributor_key(sales, draft), resellers, ["cnpj_revenda"])
    # Partition the join by month so the facts can be written without another shuffle.
    month = key_month(F.col("chave_negocio")).alias(MONTH_COLUMN)
    facts = draft.located_facts(collect_key_months(sales)).select("*", month)
    ids = ids.select(month, "chave_negocio", "drevenda_key", "ddist_key")
    matched = materialize(
        join_range_partitioned(facts, [MONTH_COLUMN, "chave_negocio"], ids), dense=True
    )
    return _commit_filled_ids(
        draft, matched, id_revenda="drevenda_key", id_dist="ddist_key"
    )


def recover_distributors(warehouse: Warehouse) -> DataFrame:
    """Backfill id_dist from the business key, for facts whose feed files are no longer available.

    The distributor name is the key with its invoice, product, date and quantity suffix removed.
    Returns the written facts with that name and a status: 'filled', 'unmatched' if no dimension
    member has the name, or 'unreadable' if the key does not end with the expected suffix.
    """
    draft = warehouse.begin("distributors")
    key = F.col("chave_negocio")
    suffix = business_key(
        F.lit(""), *map(F.col, ("invoice_number", "pn", "salesdate", "qty"))
    )
    name = F.when(key.endswith(suffix), F.left(key, F.length(key) - F.length(suffix)))
    facts = with_attributes(
        draft.located_facts(), draft.star(months=()), ["salesdate", "pn"]
    )
    status = "IF(distributor IS NULL, 'unreadable', IF(ddist_key IS NULL, 'unmatched', 'filled'))"
    joined = _with_distributor_key(facts.withColumn("distributor", name), draft)
    enriched = materialize(joined.withColumn("status", F.expr(status)))
    written = _commit_filled_ids(draft, enriched, id_dist="ddist_key").read(FACTS.name)
    return written.join(enriched.select(FACTS.key, "distributor", "status"), FACTS.key)


def fill_master_ids(
    sales: DataFrame, customers: DataFrame, skus: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Populate id_cf_raiz and id_skus from master data and report each fact's match status.

    Customers are matched on the company root of the end customer in the loaded current ``sales``.
    Product codes are matched exactly first, then ignoring case and surrounding spaces.

    Returns the written facts with customer_status and sku_status: 'filled', 'ambiguous' if several
    IDs match (the smallest is used) or 'unlisted'. customer_status can also be 'not_a_company', or
    'unknown' if no sale provides an end customer, since facts do not store one. Unmatched IDs are
    left unchanged.
    """
    draft = warehouse.begin("masters")
    facts = draft.located_facts()
    # The lookups use only IDs and codes. Full fact rows are shuffled once, to join both results.
    customer_codes = sales.select("chave_negocio", "end_customer_code").dropna()
    company_roots = facts.join(customer_codes, "chave_negocio").select(
        FACTS.key, company_root(F.col("end_customer_code")).alias("code")
    )
    customer_lookup = _build_master_lookup(customers, F.col("cnpj_raiz"), "id_cf_raiz")
    customer_ids = lookup_join(company_roots, customer_lookup, ["code"]).selectExpr(
        FACTS.key,
        "listed.id AS customer_id",
        "coalesce(listed.status, nvl2(code, 'unlisted', 'not_a_company')) AS customer_status",
    )
    normalized_code = fold_code(F.col("pn"))
    products = materialize(
        draft.read(PRODUCTS.name)
        .withColumn("code", normalized_code)
        .join(
            _build_master_lookup(skus, F.col("pn"), "id_skus").toDF("pn", "exact"),
            "pn",
            "left",
        )
        .join(_build_master_lookup(skus, normalized_code, "id_skus"), "code", "left")
        .select(PRODUCTS.key, F.coalesce("exact", "listed").alias("sku"))
    )
    sku_ids = lookup_join(
        facts.select(FACTS.key, PRODUCTS.key), products, [PRODUCTS.key]
    ).selectExpr(FACTS.key, "sku.id AS sku_id", "sku.status AS sku_status")
    defaults = {"customer_status": "unknown", "sku_status": "unlisted"}
    enriched = materialize(
        join_range_partitioned(facts, [FACTS.key], customer_ids, sku_ids).fillna(
            defaults
        ),
        dense=True,
    )
    written = _commit_filled_ids(
        draft, enriched, id_cf_raiz="customer_id", id_skus="sku_id"
    ).read(FACTS.name)
    return written.join(
        enriched.select(FACTS.key, "customer_status", "sku_status"), FACTS.key
    )


def _build_master_lookup(master: DataFrame, code: Column, id_column: str) -> DataFrame:
    status = f"IF(min({id_column}) = max({id_column}), 'filled', 'ambiguous')"
    match_struct = F.expr(
        f"struct(min({id_column}) AS id, {status} AS status) AS listed"
    )
    return materialize(master.groupBy(code.alias("code")).agg(match_struct))


def _with_distributor_key(df: DataFrame, draft: Draft) -> DataFrame:
    keys = draft.read(DISTRIBUTORS.name).selectExpr(
        "nome_distribuidor AS distributor", "ddist_key"
    )
    return lookup_join(df, keys, ["distributor"])


def _commit_filled_ids(draft: Draft, facts: DataFrame, **sources: str) -> Snapshot:
    """Update each placeholder from its source column, where not null, and commit.

    ``facts`` must contain every row of the files it covers.
    """
    with draft:
        draft.widen(FACTS.name, *sources)
        draft.update(
            facts,
            {target: F.coalesce(source, target) for target, source in sources.items()},
        )
        return draft.commit()
