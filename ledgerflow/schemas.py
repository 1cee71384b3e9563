"""Declared schemas of the input tables and of the typed outputs.

Raw inputs are read with these schemas instead of inferring them, so every column
keeps its text form (keys keep leading zeros, amounts keep their locale format).
"""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
BOOL = T.BooleanType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()
BINARY = T.BinaryType()
MONEY = T.DecimalType(15, 2)
TOTAL = T.DecimalType(20, 2)
STRING_LIST = T.ArrayType(T.StringType())
STRING_MAP = T.MapType(T.StringType(), T.StringType())


def struct(**fields: T.DataType) -> T.StructType:
    """A nullable-field StructType from name=type pairs, in the order given."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields.items()])

# Raw registry file, one row per line as read; a later row_seq replaces earlier rows.
REGISTRY_ROWS = struct(row_seq=LONG, registro_ans=STRING, cnpj=STRING, razao_social=STRING, nome_fantasia=STRING, modalidade=STRING, cidade=STRING, uf=STRING, cep=STRING, data_registro_ans=STRING)

# Quarterly ledger lines split into fields, all text.
LEDGER_ROWS = struct(source_file=STRING, line_no=LONG, data=STRING, reg_ans=STRING, cd_conta_contabil=STRING, descricao=STRING, vl_saldo_inicial=STRING, vl_saldo_final=STRING)

# Raw delimited files, one row per text line.
SOURCE_LINES = struct(path=STRING, line_no=LONG, line=STRING)

# Downloaded ZIP archives.
LEDGER_ARCHIVES = struct(url=STRING, fetched_at=TIMESTAMP, content=BINARY)

# Fetched directory listing pages.
LISTING_PAGES = struct(url=STRING, fetched_at=TIMESTAMP, status=INT, html=STRING)

# Warehouse dimension and fact tables.
OPERATORS = struct(registro_ans=STRING, cnpj=STRING, razao_social=STRING, modalidade=STRING, uf=STRING)
EXPENSE_ENTRIES = struct(id=LONG, registro_ans=STRING, data_evento=DATE, valor=MONEY, descricao_conta=STRING)

INPUT_SCHEMAS = {
    "registry_rows": REGISTRY_ROWS,
    "ledger_rows": LEDGER_ROWS,
    "source_lines": SOURCE_LINES,
    "ledger_archives": LEDGER_ARCHIVES,
    "listing_pages": LISTING_PAGES,
    "operators": OPERATORS,
    "expense_entries": EXPENSE_ENTRIES,
}

# The six ledger fields, in the order the consolidation job expects them.
LEDGER_FIELDS = ("data", "reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_inicial", "vl_saldo_final")

# Typed outputs.
ENTITIES = struct(entity_id=STRING, tax_id=STRING, name=STRING, segment=STRING, state=STRING, tax_id_valid=BOOL)
CONSOLIDATED = struct(tax_id=STRING, name=STRING, entity_id=STRING, segment=STRING, state=STRING, amount=MONEY, tax_id_valid=BOOL, period=DATE)
SUMMARY = struct(name=STRING, state=STRING, total=TOTAL, mean=MONEY, stddev=MONEY, position=INT)
EXPENSE_FACTS = struct(id=LONG, entity_id=STRING, period=DATE, amount=MONEY, description=STRING)

# The stored summary table: the summary plus the load time shared by all its rows.
SUMMARY_TABLE = T.StructType(SUMMARY.fields + [T.StructField("loaded_at", TIMESTAMP, True)])
