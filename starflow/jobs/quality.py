"""Jobs that check constraints and report on data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.jobs import inputs
from starflow.model import DISTRIBUTORS, FACT_DIMENSIONS, FACTS, PRODUCTS, RESELLERS
from starflow.operators.constraints import find_violations
from starflow.operators.frames import union_all
from starflow.plans.staging import STAGED_RULES
from starflow.plans.star import prepare_batch
from starflow.plans.validation import batch_violations, orphan_facts
from starflow.quality import dimensions, facts, feeds, warehouse
from starflow.runtime.scratch import materialize
from starflow.sources.tables import STAGED_FACTS, read_input


def validate_star_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each declared constraint that the feed batch violates, with its row count."""
    return batch_violations(
        prepare_batch(materialize(inputs.read_clean_rows(spark, data_dir)))
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged facts with a null in a required column."""
    rules = [rule for rule in STAGED_RULES if rule.problem == "is_null"]
    staged_df = read_input(spark, data_dir, STAGED_FACTS)
    violations_df = find_violations(staged_df, rules, ["staged_id", "chave_negocio"])
    return violations_df.select("staged_id", "column_name", "chave_negocio")


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that exceed the fact table's length or range limits."""
    rules = [rule for rule in STAGED_RULES if rule.problem != "is_null"]
    staged_df = read_input(spark, data_dir, STAGED_FACTS)
    return find_violations(staged_df, rules, ["staged_id"]).drop("problem")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business keys in the staged batch and flag those whose rows conflict."""
    return facts.staged_duplicates(read_input(spark, data_dir, STAGED_FACTS))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in stored or staged facts that have no matching dimension row."""
    dim_tables = inputs.read_stored_tables(spark, data_dir, *FACT_DIMENSIONS)
    orphans = {
        FACTS.name: orphan_facts(
            inputs.read_stored_table(spark, data_dir, FACTS), dim_tables
        ),
        STAGED_FACTS: orphan_facts(
            read_input(spark, data_dir, STAGED_FACTS), dim_tables, "staged_id"
        ),
    }
    return union_all(
        df.select(F.lit(t).alias("table_name"), "*") for t, df in orphans.items()
    )


def audit_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every declared constraint on the six stored tables, with any violations."""
    return warehouse.audit(inputs.read_stored_tables(spark, data_dir))


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates, products and distributors with conflicting attributes across feed rows."""
    return dimensions.attribute_conflicts(inputs.read_clean_rows(spark, data_dir))


def lookalike_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product codes and distributor names that differ only in case or surrounding spaces."""
    star = inputs.read_stored_tables(spark, data_dir, PRODUCTS, DISTRIBUTORS)
    return dimensions.find_key_variants(inputs.read_clean_rows(spark, data_dir), star)


def stored_dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored product and reseller attributes that differ from the latest feed rows."""
    star = inputs.read_stored_tables(spark, data_dir, PRODUCTS, RESELLERS)
    return dimensions.attribute_drift(inputs.read_clean_rows(spark, data_dir), star)


def business_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct lines in a delivery that share a business key and so load as one fact."""
    return facts.key_collisions(inputs.read_loadable_rows(spark, data_dir))


def quantity_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored invoice lines duplicated by a quantity correction, with the excess units."""
    return facts.corrected_lines(inputs.read_stored_table(spark, data_dir, FACTS))


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sales whose quantity is implausibly large for their product."""
    return facts.outsize_quantities(inputs.read_stored_table(spark, data_dir, FACTS))


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every delivered row as filtered, unloadable, superseded or current."""
    return feeds.reconcile(inputs.read_raw_rows(spark, data_dir))


def feed_quality_by_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues masked by cleansing, per distributor."""
    return feeds.distributor_scores(inputs.read_raw_rows(spark, data_dir))


def recoverable_filtered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and units filtered out only because of a misspelling, per distributor."""
    return feeds.find_near_miss_rejects(inputs.read_raw_rows(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every sales column in both feeds."""
    return feeds.column_profile(inputs.read_raw_rows(spark, data_dir))


def late_arrival_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving sales increased each month's reported units."""
    return feeds.restatements(
        inputs.read_raw_rows(spark, data_dir),
        inputs.read_stored_table(spark, data_dir, FACTS),
    )


def distributor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive deliveries with no rows from a distributor."""
    return feeds.reporting_gaps(inputs.read_raw_rows(spark, data_dir))
