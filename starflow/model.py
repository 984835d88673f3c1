"""Defines the six warehouse tables used to derive schemas, constraint checks and database DDL."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Field:
    """A column definition. ``limit`` is the maximum string length, in code points."""

    name: str
    type: str
    limit: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Table:
    """A star schema table. The first field is the surrogate key and the second the natural key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def natural_key(self) -> str:
        return self.fields[1].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the schema, filling missing optional ones with null."""
        input_cols = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({f.name if f.required or f.name in input_cols else 'NULL'} AS {f.type})"
                f" AS {f.name}"
                for f in self.fields
            )
        )


DATES = Table(
    "dim_data",
    (
        Field("data_key", "bigint", required=True),
        Field("salesdate", "date", required=True),
        Field("dia", "int"),
        Field("mes", "int"),
        Field("ano", "int"),
        Field("semana_fiscal", "string", 10),
    ),
)

SALES_TYPES = Table(
    "dim_tipo_venda",
    (
        Field("tipo_venda_key", "bigint", required=True),
        Field("salestype", "string", 50, required=True),
        Field("descricao", "string", 100),
    ),
)

PRODUCTS = Table(
    "dim_produto",
    (
        Field("produto_key", "bigint", required=True),
        Field("pn", "string", 100, required=True),
        Field("product_type", "string", 50),
        Field("lfd_flag", "string", 10),
    ),
)

RESELLERS = Table(
    "drevenda",
    (
        Field("drevenda_key", "bigint", required=True),
        Field("cnpj_revenda", "string", 18, required=True),
        Field("distributor_name", "string", 100),
        Field("tier1_partner_code", "string", 18),
        Field("tier2_partner_name", "string", 100),
        Field("estado", "string", 5),
        Field("cidade", "string", 100),
        Field("natureza", "string", 50),
    ),
)

DISTRIBUTORS = Table(
    "ddistribuidor",
    (
        Field("ddist_key", "bigint", required=True),
        Field("nome_distribuidor", "string", 100, required=True),
        Field("cnpj_distribuidor", "string", 18),
    ),
)

FACTS = Table(
    "fsellout",
    (
        Field("fato_id", "bigint", required=True),
        Field("chave_negocio", "string", 255, required=True),
        Field("data_key", "bigint", required=True),
        Field("tipo_venda_key", "bigint", required=True),
        Field("produto_key", "bigint", required=True),
        Field("id_revenda", "int"),
        Field("id_cf_raiz", "int"),
        Field("id_skus", "int"),
        Field("id_dist", "int"),
        Field("qty", "int", required=True),
        Field("invoice_number", "string", 50),
        Field("projeto", "string", 50),
    ),
)

DIMENSIONS = (DATES, SALES_TYPES, PRODUCTS, RESELLERS, DISTRIBUTORS)
TABLES = (*DIMENSIONS, FACTS)

# Dimensions referenced by the fact table. Each foreign key is named after the dimension's key.
FACT_DIMENSIONS = (DATES, SALES_TYPES, PRODUCTS)

# Fact columns that hold 0 until an enrichment job fills them.
PLACEHOLDER_COLUMNS = ("id_revenda", "id_cf_raiz", "id_skus", "id_dist")

# The fact columns that an upsert overwrites.
FACT_VALUE_COLUMNS = tuple(FACTS.columns[2:])

# One DataFrame per table: a transformed batch, a warehouse snapshot or the changes from one load.
Star = Mapping[Table, DataFrame]
