"""Company registry and account-code lookups, cleaned for joins and column naming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import control_label, sector_label, strip_non_ascii
from ledgerlake.functions.text import slugify

# Control types that become 0/1 flags, in feature order.
CONTROL_TYPES = (
    "ESTATAL",
    "ESTATAL_HOLDING",
    "ESTRANGEIRO",
    "ESTRANGEIRO_HOLDING",
    "PRIVADO",
    "PRIVADO_HOLDING",
)
FLAG_COLUMNS = tuple(f"is_{c.lower()}" for c in CONTROL_TYPES)


def dedupe_registry(registry: DataFrame) -> DataFrame:
    """One registry row per tax id (exact text): the first by raw sector, then raw control type,
    ascending by code point with nulls last.

    A ``min`` over a struct whose leading null flags push nulls last; it aggregates partially
    on every task, so a tax id registered many times never gathers its rows in one place.
    """
    pick = F.min(
        F.struct(
            F.col("SETOR_ATIV").isNull().alias("s_null"),
            F.col("SETOR_ATIV").alias("s"),
            F.col("CONTROLE_ACIONARIO").isNull().alias("c_null"),
            F.col("CONTROLE_ACIONARIO").alias("c"),
        )
    )
    return registry.groupBy("CNPJ_CIA").agg(pick.alias("first")).select(
        "CNPJ_CIA",
        F.col("first.s").alias("SETOR_ATIV"),
        F.col("first.c").alias("CONTROLE_ACIONARIO"),
    )


def clean_registry(registry: DataFrame) -> DataFrame:
    """One row per tax id with normalised sector (``cat_sector``) and control type
    (``cat_control``) labels; nulls stay null."""
    return dedupe_registry(registry.select("CNPJ_CIA", "SETOR_ATIV", "CONTROLE_ACIONARIO")).select(
        F.col("CNPJ_CIA").alias("id_cnpj"),
        sector_label("SETOR_ATIV").alias("cat_sector"),
        control_label("CONTROLE_ACIONARIO").alias("cat_control"),
    )


def flag_columns(control: str = "cat_control") -> list:
    """Six 0/1 flags, one per control type; null or any other label gives six zeros."""
    return [
        F.coalesce((F.col(control) == F.lit(c)).cast("int"), F.lit(0)).alias(name)
        for c, name in zip(CONTROL_TYPES, FLAG_COLUMNS)
    ]


def control_flags(clean: DataFrame) -> DataFrame:
    """Per registered company, its control type as six 0/1 flags.

    After de-duplication a company has one control type, so the flags are a projection; no
    pivot or self-join is needed.
    """
    return clean.select("id_cnpj", *flag_columns())


def clean_code_table(codes: DataFrame) -> DataFrame:
    """Account-code lookup with codes as text, descriptions as slugs and the abbreviation dropped."""
    return codes.select(
        F.col("codigo").cast("string").alias("codigo"),
        slugify("tipo").alias("tipo"),
        "demonstracao",
        "ordem",
    )


def strip_company_names(raw: DataFrame) -> DataFrame:
    """Every distinct filed company name with its plain-ASCII form (other characters deleted)."""
    names = raw.select(F.col("DENOM_CIA").alias("txt_company_name")).filter(
        F.col("txt_company_name").isNotNull()
    ).distinct()
    return names.select("txt_company_name", strip_non_ascii("txt_company_name").alias("txt_ascii"))


def slugify_account_names(*raws: DataFrame) -> DataFrame:
    """Every distinct account description of the given filing tables with its slug.

    Descriptions are de-duplicated before the Python UDF, so it runs once per distinct text.
    """
    descriptions = None
    for raw in raws:
        part = raw.select(F.col("DS_CONTA").alias("ds_conta"))
        descriptions = part if descriptions is None else descriptions.unionByName(part)
    distinct = descriptions.filter(F.col("ds_conta").isNotNull()).distinct()
    return distinct.select("ds_conta", slugify("ds_conta").alias("slug"))


CLEAN_REGISTRY_SQL = r"""
WITH r AS (
  SELECT CNPJ_CIA, SETOR_ATIV, CONTROLE_ACIONARIO,
         row_number() OVER (PARTITION BY CNPJ_CIA
                            ORDER BY SETOR_ATIV ASC NULLS LAST,
                                     CONTROLE_ACIONARIO ASC NULLS LAST) AS n
  FROM company_registry
)
SELECT CNPJ_CIA AS id_cnpj,
       regexp_replace(regexp_replace(upper(SETOR_ATIV), '[_():;,.!?\-]', '', 'g'), '[ \t\n\x0B\f\r]+', '_', 'g') AS cat_sector,
       regexp_replace(upper(CONTROLE_ACIONARIO), '[ \t\n\x0B\f\r]+', '_', 'g') AS cat_control
FROM r WHERE n = 1
"""

CONTROL_FLAGS_SQL = f"""
WITH c AS ({CLEAN_REGISTRY_SQL})
SELECT id_cnpj,
""" + ",\n".join(
    f"       CAST(coalesce(cat_control = '{c}', false) AS INT) AS {n}" for c, n in zip(CONTROL_TYPES, FLAG_COLUMNS)
) + "\nFROM c"

STRIP_NON_ASCII_SQL = r"""
SELECT DISTINCT DENOM_CIA AS txt_company_name, regexp_replace(DENOM_CIA, '[^\x00-\x7F]', '', 'g') AS txt_ascii
FROM itr_dre WHERE DENOM_CIA IS NOT NULL
"""
