"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches a word in lowercased text: digits, a-z and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_MAX_DOC_ID = 2**63 - 1


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def document_key() -> Column:
    """Build a composite key that sorts by ``doc_id``, nulls last.

    A hash of the text distinguishes documents that share an id.
    """
    return F.struct(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID)).alias("id"),
        F.xxhash64(sanitized_text()).alias("digest"),
    )


def nest_with_key(df: DataFrame, key: Column) -> DataFrame:
    """Select the fields of ``key`` and nest the input columns in ``row`` to avoid name collisions.

    The key is flattened because joining on a struct would cast it, causing a downstream window to
    shuffle the texts again.
    """
    return df.select(key.alias("key"), F.struct("*").alias("row")).select(
        "key.*", "row"
    )


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, evaluating it once per row."""
    nested_df = df.select(
        F.struct("*").alias("row"), F.explode(F.array(struct_col)).alias("added")
    )
    return unnest(nested_df, F.col("added"))


def unnest(nested_df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten ``row`` and append the fields of ``struct_col``, replacing any of the same name."""
    structs_df = nested_df.select("row", struct_col.alias("added"))
    added_names, row_names = (
        structs_df.schema[name].dataType.names for name in ("added", "row")
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in row_names
        if name.lower() not in added_names
    ]
    return structs_df.select(*passthrough_cols, "added.*")
