"""Reference SQL (DuckDB dialect) for the format round trips: each states the rows the
source table must give back."""

DOCUMENT_LINES_SQL = "SELECT coalesce(regexp_replace(text, '[\\r\\n]+', ' ', 'g'), '') AS value FROM documents"

ORDERS_SQL = "SELECT * FROM orders"

EVENTS_SQL = "SELECT * FROM events"

EVENT_PROPS_K_SQL = """
SELECT event_id, TRY_CAST(json_extract_string(props, '$.k') AS INTEGER) AS k,
       CASE WHEN json_valid(props) THEN NULL ELSE props END AS corrupt
FROM events"""

LINEITEM_NARROW_SQL = "SELECT l_orderkey, l_linenumber, l_quantity FROM lineitem"

CUSTOMER_SQL = "SELECT * FROM customer"

NATION_NAMES_SQL = "SELECT n_nationkey, n_name FROM nation"

FINISHED_ORDERS_SQL = "SELECT o_orderkey, o_orderstatus, o_orderpriority FROM orders WHERE o_orderstatus = 'F'"

LOADED_ORDERS_SQL = "SELECT o_orderkey, o_custkey, o_totalprice, o_orderstatus FROM orders"

INSERTED_ORDERS_SQL = "SELECT o_orderkey, o_totalprice, o_orderstatus FROM orders WHERE o_orderstatus IN ('O', 'F', 'P')"

EVOLVED_CUSTOMER_SQL = """
SELECT c_name AS name, c_custkey AS key, CAST(c_acctbal AS DECIMAL(12, 2)) AS balance, CAST(NULL AS VARCHAR) AS c_note
FROM customer"""

ORDER_KEY_PRICE_SQL = "SELECT o_orderkey, round(o_totalprice * 100) / 100.0 AS o_totalprice FROM orders"

STATUS_COUNTS_PER_VIEW_SQL = """
SELECT o_orderstatus, count(*) AS n, count(*) AS n_global, count(*) AS n_permanent FROM orders GROUP BY o_orderstatus"""

ACCESS_LOG_SQL = """
SELECT '10.' || CAST(user_id % 256 AS VARCHAR) || '.0.1' AS ip, CAST(user_id AS VARCHAR) AS userid,
       'u' || CAST(user_id AS VARCHAR) AS user_name, strftime(ts, '%d/%b/%Y:%H:%M:%S') AS time,
       'GET /' || coalesce(event_type, '-') || ' HTTP/1.1' AS request, CASE WHEN event_type = 'error' THEN '500' ELSE '200' END AS status,
       CAST(event_id AS VARCHAR) AS file_size
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "text_io": DOCUMENT_LINES_SQL,
    "csv_io": ORDERS_SQL,
    "json_io": EVENTS_SQL,
    "malformed_records": EVENT_PROPS_K_SQL,
    "parquet_io": LINEITEM_NARROW_SQL,
    "orc_io": ORDERS_SQL,
    "avro_io": CUSTOMER_SQL,
    "sequence_file_io": NATION_NAMES_SQL,
    "partitioned_io": FINISHED_ORDERS_SQL,
    "load_files": LOADED_ORDERS_SQL,
    "insert_select": INSERTED_ORDERS_SQL,
    "evolve_columns": EVOLVED_CUSTOMER_SQL,
    "views": STATUS_COUNTS_PER_VIEW_SQL,
    "regex_source": ACCESS_LOG_SQL,
}
