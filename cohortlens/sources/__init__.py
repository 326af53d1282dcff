"""Readers and writers for the physician, lookup, procedure and drug tables."""

from cohortlens.sources.tables import (
    DRUGS,
    PHYSICIANS,
    PROCEDURE_CODES,
    PROCEDURES,
    SCHEMAS,
    Tables,
    load_tables,
    read_table,
)
