"""Product type classification from product codes, to recover rows with a missing type.

The model is a decision list (Yarowsky, ACL 1994) over the character n-grams of the full code: the
highest-confidence n-gram determines the type. Unlike a sum over all n-grams, this is robust to the
random serial part of a code.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow import rules
from starflow.functions.cells import fold_code
from starflow.operators.joins import lookup_join
from starflow.runtime.scratch import materialize

OTHER = "OTHER"
NGRAM_LENGTHS = (3, 4, 5)

# Pseudocount of counterexamples added to each rule, which lowers the confidence of rare n-grams.
CONFIDENCE_SMOOTHING = 3


def _explode_ngrams(codes_df: DataFrame) -> DataFrame:
    """Explode pn into one row per n-gram and drop pn itself, which may be very long.

    Every code also gets the empty n-gram, which serves as the fallback rule.
    """
    text = F.concat(F.lit("^"), fold_code(F.col("pn")), F.lit("$"))
    ngrams = (
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}})).")) for n in NGRAM_LENGTHS
    )
    return codes_df.withColumn(
        "gram", F.explode(F.concat(F.array(F.lit("")), *ngrams))
    ).drop("pn")


def learn_rules(train_df: DataFrame) -> DataFrame:
    """Learn (gram, label, confidence) rules from one (pn, label) row per product."""
    return (
        _explode_ngrams(train_df)
        .groupBy("gram", "label")
        .agg(F.count("*").alias("votes"))
        .groupBy("gram")
        .agg(
            F.expr("min_by(label, struct(-votes, label)) AS label"),
            F.expr(
                f"IF(gram = '', 0, max(votes) / (sum(votes) + {CONFIDENCE_SMOOTHING})) AS confidence"
            ),
        )
    )


def apply_rules(codes_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add predicted_type to ``codes_df``, which has one row per pn."""
    indexed_df = materialize(
        codes_df.withColumn("code_id", F.monotonically_increasing_id())
    )
    predictions_df = (
        lookup_join(
            _explode_ngrams(indexed_df.select("code_id", "pn")), rules_df, ["gram"]
        )
        .fillna({"label": OTHER, "confidence": -1})
        .groupBy("code_id")
        .agg(F.expr("min_by(label, struct(-confidence, label)) AS predicted_type"))
    )
    return indexed_df.join(predictions_df, "code_id").drop("code_id")


def backtest_types(consolidated_df: DataFrame, split_date: date) -> DataFrame:
    """Train on deliveries before ``split_date`` and predict the type of every code in the rest."""

    def build_mode_sql(condition: str) -> str:
        return f"min_by(label, struct(-count, label)) FILTER (WHERE {condition} AND label IS NOT NULL)"

    type_col = F.col("product_type")
    label = F.when(type_col.isin(*rules.PRODUCT_TYPES), type_col).when(
        type_col.isNotNull(), OTHER
    )
    codes_df = materialize(
        consolidated_df.filter("pn IS NOT NULL")
        .withColumns({"is_later": F.col("delivered_on") >= split_date, "label": label})
        .groupBy("pn", "is_later", "label")
        .count()
        .groupBy("pn")
        .agg(
            F.some("is_later").alias("is_tested"),
            F.expr(build_mode_sql("NOT is_later")).alias("known_type"),
            F.expr(build_mode_sql("is_later")).alias("actual_type"),
        )
    )
    rules_df = materialize(
        learn_rules(codes_df.selectExpr("pn", "known_type AS label").dropna())
    )
    return apply_rules(codes_df.filter("is_tested"), rules_df).selectExpr(
        "pn",
        "known_type IS NULL AS is_unseen",
        "actual_type",
        "coalesce(known_type, predicted_type) AS predicted_type",
    )
