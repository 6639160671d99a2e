"""Explicit schemas for the file-based input feeds."""

CATALOG_COLUMNS_SCHEMA = """
    db_name string, table_name string, ordinal_position int, engine string, table_schema string,
    table_type string, column_name string, data_type string, character_maximum_length bigint,
    is_nullable string, column_default string, extra string, constraint_name string,
    referenced_table_name string, referenced_column_name string, update_rule string,
    delete_rule string
"""

DUMP_ROWS_SCHEMA = """
    record_id bigint, db_name string, table_name string, side string, read_at timestamp_ntz,
    vals array<string>
"""

LOAD_LOG_SCHEMA = """
    load_id bigint, line_no int, db_name string, logged_at timestamp_ntz, line string,
    detail binary, exit_code int, file_path string, file_bytes bigint
"""

SALES_LINES_SCHEMA = """
    rowid bigint, fk_facture bigint, fk_product bigint, qty decimal(12,3), subprice decimal(18,4),
    tva_tx decimal(7,4), total_ht decimal(18,4), total_tva decimal(18,4), total_ttc decimal(18,4),
    buy_price_ht decimal(18,4), tms timestamp_ntz
"""

TICKET_EXTRACTS_SCHEMA = """
    rowid bigint, ref string, subject string, type_code string, severity_code string,
    fk_statut int, fk_soc bigint, fk_user_assign bigint, datec timestamp_ntz,
    date_close timestamp_ntz, entity int, read_at timestamp_ntz
"""
