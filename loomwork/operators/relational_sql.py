"""Reference SQL (DuckDB dialect, tables as views of their own name) for the relational queries."""

LINEITEM_REVENUE_SQL = """
SELECT l_orderkey AS order_key, l_linenumber, l_extendedprice, l_discount,
       l_extendedprice * (1 - l_discount) AS revenue, 'lineitem' AS source
FROM lineitem"""

QUANTITY_COMPARISON_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE l_quantity = 10) AS eq, count(*) FILTER (WHERE l_quantity != 10) AS ne,
       count(*) FILTER (WHERE l_quantity < 10) AS lt, count(*) FILTER (WHERE l_quantity <= 10) AS le,
       count(*) FILTER (WHERE l_quantity > 10) AS gt, count(*) FILTER (WHERE l_quantity >= 10) AS ge,
       count(*) FILTER (WHERE l_discount IS NOT DISTINCT FROM NULL) AS null_safe_null
FROM lineitem"""

FILTERED_ORDERS_SQL = """
SELECT o_orderkey, o_orderstatus, o_totalprice, o_orderpriority FROM orders
WHERE ((o_orderstatus IN ('F', 'O') AND o_totalprice BETWEEN 1000 AND 100000) OR NOT starts_with(o_orderpriority, '1'))
  AND o_orderdate IS NOT NULL"""

PATTERN_PARTS_SQL = """
SELECT p_partkey, p_name, p_type FROM part WHERE p_name LIKE '%green%' OR regexp_matches(p_type, '^(STANDARD|SMALL) ')"""

ORDER_KEY_RANGE_SQL = "SELECT o_orderkey, o_custkey FROM orders WHERE o_orderkey BETWEEN 100 AND 2000"

LATEST_ORDER_PER_CUSTOMER_SQL = """
SELECT o_custkey, arg_max(o_orderkey, (o_orderdate, o_orderkey)) FILTER (WHERE o_orderdate IS NOT NULL) AS latest_order,
       count(*) AS orders
FROM orders GROUP BY o_custkey"""

ORDER_BANDS_SQL = """
SELECT o_orderkey,
       CASE WHEN o_totalprice < 50000 THEN 'low' WHEN o_totalprice < 200000 THEN 'mid' ELSE 'high' END AS band,
       CASE o_orderpriority WHEN '1-URGENT' THEN 'urgent' WHEN '2-HIGH' THEN 'high' ELSE 'normal' END AS class
FROM orders"""

CUSTOMERS_ABOVE_AVERAGE_SQL = """
WITH totals AS (SELECT o_custkey, sum(o_totalprice) AS total FROM orders GROUP BY o_custkey)
SELECT o_custkey, total FROM totals WHERE total > (SELECT avg(total) FROM totals)"""

ORDER_HASH_BUCKET_SQL = """
SELECT o_orderkey, o_custkey FROM orders
WHERE CAST(('0x' || substr(md5(CAST(o_orderkey AS VARCHAR)), 1, 8)) AS BIGINT) % 8 = 0"""

ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o_orderkey, c_custkey, c_name, o_totalprice FROM orders JOIN customer ON o_custkey = c_custkey"""

CUSTOMERS_FULL_ORDERS_SQL = """
SELECT c_custkey, c_name, o_orderkey, o_custkey FROM customer FULL JOIN orders ON c_custkey = o_custkey"""

CUSTOMERS_WITH_ORDERS_SQL = """
SELECT c_custkey, c_name FROM customer WHERE c_custkey IN (SELECT o_custkey FROM orders)"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c_custkey, c_name FROM customer c WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey)"""

CUSTOMER_COGROUP_SQL = """
WITH a AS (SELECT o_custkey AS key, list_sort(list(o_orderkey)) AS orders FROM orders GROUP BY 1),
b AS (SELECT c_custkey AS key, coalesce(list(c_name) FILTER (WHERE c_name IS NOT NULL), []) AS names FROM customer GROUP BY 1)
SELECT coalesce(a.key, b.key) AS key, coalesce(orders, []) AS orders, coalesce(names, []) AS names
FROM a FULL JOIN b ON a.key = b.key"""

ZIPPED_CUSTOMERS_SUPPLIERS_SQL = """
WITH c AS (SELECT row_number() OVER (ORDER BY c_custkey) AS i, c_custkey, c_name FROM customer),
s AS (SELECT row_number() OVER (ORDER BY s_suppkey) AS i, s_suppkey, s_name FROM supplier)
SELECT CAST(i AS INTEGER) AS i, c_custkey, c_name, s_suppkey, s_name FROM c JOIN s USING (i)"""

LINEITEM_TOTALS_SQL = """
SELECT count(*) AS rows, sum(l_quantity) AS quantity, avg(l_extendedprice) AS mean_price,
       min(l_discount) AS min_discount, max(l_discount) AS max_discount
FROM lineitem"""

LINEITEM_BY_FLAG_STATUS_SQL = """
SELECT l_returnflag, l_linestatus, count(*) AS rows, sum(l_quantity) AS quantity, avg(l_discount) AS mean_discount,
       max(l_extendedprice) - min(l_extendedprice) AS price_spread
FROM lineitem GROUP BY 1, 2"""

FREQUENT_CUSTOMERS_SQL = "SELECT o_custkey, count(*) AS orders FROM orders GROUP BY 1 HAVING count(*) >= 15"

DISTINCT_USERS_PER_TYPE_SQL = "SELECT event_type, count(DISTINCT user_id) AS users FROM events GROUP BY 1"

EVENTS_PER_TYPE_SQL = 'SELECT event_type, count(*) AS "count" FROM events GROUP BY 1'

CUSTOMER_STATUS_LISTS_SQL = """
SELECT o_custkey, coalesce(list_sort(list(o_orderstatus) FILTER (WHERE o_orderstatus IS NOT NULL)), []) AS statuses,
       coalesce(list_sort(list(DISTINCT o_orderstatus) FILTER (WHERE o_orderstatus IS NOT NULL)), []) AS distinct_statuses
FROM orders GROUP BY 1"""

FIRST_LAST_EVENT_SQL = """
SELECT user_id, arg_min_null(event_type, (ts, event_id)) AS first, arg_max_null(event_type, (ts, event_id)) AS last
FROM events WHERE ts IS NOT NULL GROUP BY 1"""

QUANTITY_MOMENTS_SQL = """
WITH m AS (SELECT l_returnflag, avg(l_quantity) AS mu FROM lineitem GROUP BY 1)
SELECT l.l_returnflag, stddev_samp(l_quantity) AS std, var_samp(l_quantity) AS var, stddev_pop(l_quantity) AS std_pop,
       CASE WHEN var_pop(l_quantity) > 0 THEN avg(power(l_quantity - mu, 3)) / power(var_pop(l_quantity), 1.5) END AS skew,
       CASE WHEN var_pop(l_quantity) > 0 THEN avg(power(l_quantity - mu, 4)) / power(var_pop(l_quantity), 2) - 3 END AS kurt
FROM lineitem l JOIN m ON l.l_returnflag IS NOT DISTINCT FROM m.l_returnflag GROUP BY l.l_returnflag"""

QUANTITY_PRICE_CORRELATION_SQL = """
SELECT l_linestatus, corr(l_quantity, l_extendedprice) AS corr, covar_pop(l_quantity, l_extendedprice) AS covar_pop,
       covar_samp(l_quantity, l_extendedprice) AS covar_samp
FROM lineitem GROUP BY 1"""

ORDER_PRICE_PERCENTILES_SQL = """
SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9]) AS p, unnest(quantile_cont(o_totalprice, [0.1, 0.25, 0.5, 0.75, 0.9])) AS value
FROM orders"""

STATUS_BY_PRIORITY_SQL = """
SELECT o_orderstatus,
       count(*) FILTER (WHERE o_orderpriority = '1-URGENT') AS "1-URGENT", count(*) FILTER (WHERE o_orderpriority = '2-HIGH') AS "2-HIGH",
       count(*) FILTER (WHERE o_orderpriority = '3-MEDIUM') AS "3-MEDIUM",
       count(*) FILTER (WHERE o_orderpriority = '4-NOT SPECIFIED') AS "4-NOT SPECIFIED",
       count(*) FILTER (WHERE o_orderpriority = '5-LOW') AS "5-LOW"
FROM orders GROUP BY 1"""

QUANTITY_GROUPING_SETS_SQL = """
SELECT l_returnflag, l_linestatus, CAST(grouping(l_returnflag, l_linestatus) AS BIGINT) AS gid, sum(l_quantity) AS quantity
FROM lineitem GROUP BY GROUPING SETS ((l_returnflag), (l_linestatus), ())"""

QUANTITY_CUBE_SQL = """
SELECT l_returnflag, l_linestatus, CAST(grouping(l_returnflag) AS TINYINT) AS g_flag, CAST(grouping(l_linestatus) AS TINYINT) AS g_status,
       sum(l_quantity) AS quantity
FROM lineitem GROUP BY CUBE (l_returnflag, l_linestatus)"""

LINE_COUNT_ROLLUP_SQL = """
SELECT l_returnflag, l_linestatus, CAST(grouping(l_returnflag, l_linestatus) AS BIGINT) AS gid, count(*) AS rows
FROM lineitem GROUP BY ROLLUP (l_returnflag, l_linestatus)"""

EVENT_NEIGHBOURS_SQL = """
SELECT event_id, user_id, ts, lag(event_type) OVER w AS prev_type, lead(event_type) OVER w AS next_type
FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST)"""

ORDER_RANKS_SQL = """
SELECT o_orderkey, o_custkey, o_totalprice, CAST(rank() OVER w AS INTEGER) AS rank, CAST(dense_rank() OVER w AS INTEGER) AS dense_rank
FROM orders WINDOW w AS (PARTITION BY o_custkey ORDER BY o_totalprice DESC)"""

BALANCE_DISTRIBUTION_SQL = """
SELECT c_custkey, c_nationkey, cume_dist() OVER w AS cume_dist, percent_rank() OVER w AS percent_rank,
       CAST(ntile(4) OVER w AS INTEGER) AS quartile
FROM customer WINDOW w AS (PARTITION BY c_nationkey ORDER BY c_acctbal NULLS FIRST)"""

ORDERS_BY_PRICE_SQL = "SELECT o_orderkey, o_totalprice FROM orders"

TOP_ORDERS_SQL = "SELECT o_orderkey, o_totalprice FROM orders ORDER BY o_totalprice DESC, o_orderkey LIMIT 10"

STATUS_UNION_SQL = """
SELECT o_orderkey, o_orderstatus FROM orders WHERE o_orderstatus = 'F'
UNION ALL SELECT o_orderkey, o_orderstatus FROM orders WHERE o_orderstatus != 'O'"""

PARTIES_SQL = """
SELECT c_custkey AS key, c_name AS name, c_nationkey AS nation FROM customer
UNION ALL SELECT s_suppkey, s_name, s_nationkey FROM supplier"""

SHARED_NATIONS_SQL = "SELECT c_nationkey AS nation FROM customer INTERSECT SELECT s_nationkey FROM supplier"

UNFINISHED_CUSTOMER_STATUS_SQL = """
SELECT o_custkey, o_orderstatus FROM orders o
WHERE NOT EXISTS (SELECT 1 FROM orders f WHERE f.o_orderstatus = 'F' AND f.o_custkey IS NOT DISTINCT FROM o.o_custkey
                  AND f.o_orderstatus IS NOT DISTINCT FROM o.o_orderstatus)"""

PART_NAME_WORDS_SQL = """
SELECT p_partkey, CAST(pos - 1 AS INTEGER) AS pos, word
FROM (SELECT p_partkey, unnest(string_split(p_name, ' ')) AS word, unnest(range(1, len(string_split(p_name, ' ')) + 1)) AS pos FROM part)"""

LINEITEM_MEASURES_SQL = """
SELECT l_orderkey, l_linenumber, 'quantity' AS measure, l_quantity AS value FROM lineitem
UNION ALL SELECT l_orderkey, l_linenumber, 'discount', l_discount FROM lineitem
UNION ALL SELECT l_orderkey, l_linenumber, 'tax', l_tax FROM lineitem"""

CUSTOMER_SPEND_SQL = "SELECT o_custkey, count(*) AS orders, sum(o_totalprice) AS spend FROM orders GROUP BY 1"

MEAN_PRICE_PER_STATUS_SQL = """
SELECT o_orderstatus, avg(o_totalprice) AS custom_mean, avg(o_totalprice) AS builtin_mean FROM orders GROUP BY 1"""

ORDER_PRICE_BANDS_SQL = """
SELECT o_orderkey, CASE WHEN o_totalprice IS NULL THEN NULL WHEN o_totalprice <= 50000 THEN 'low'
                        WHEN o_totalprice <= 200000 THEN 'mid' ELSE 'high' END AS band
FROM orders"""

PIPED_NATIONS_SQL = """
SELECT CAST(n_nationkey AS VARCHAR) AS n_nationkey, n_name, CAST(n_regionkey AS VARCHAR) AS n_regionkey FROM nation"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "project": LINEITEM_REVENUE_SQL,
    "compare": QUANTITY_COMPARISON_COUNTS_SQL,
    "predicates": FILTERED_ORDERS_SQL,
    "pattern_filter": PATTERN_PARTS_SQL,
    "key_range": ORDER_KEY_RANGE_SQL,
    "key_lookup": LATEST_ORDER_PER_CUSTOMER_SQL,
    "case_when": ORDER_BANDS_SQL,
    "subquery_cte": CUSTOMERS_ABOVE_AVERAGE_SQL,
    "sample_bucket": ORDER_HASH_BUCKET_SQL,
    "join_inner": ORDERS_WITH_CUSTOMERS_SQL,
    "join_outer": CUSTOMERS_FULL_ORDERS_SQL,
    "join_semi": CUSTOMERS_WITH_ORDERS_SQL,
    "join_anti": CUSTOMERS_WITHOUT_ORDERS_SQL,
    "cogroup": CUSTOMER_COGROUP_SQL,
    "zip_rows": ZIPPED_CUSTOMERS_SUPPLIERS_SQL,
    "agg_global": LINEITEM_TOTALS_SQL,
    "agg_grouped": LINEITEM_BY_FLAG_STATUS_SQL,
    "agg_having": FREQUENT_CUSTOMERS_SQL,
    "distinct_rows": DISTINCT_USERS_PER_TYPE_SQL,
    "count_by_value": EVENTS_PER_TYPE_SQL,
    "collect_values": CUSTOMER_STATUS_LISTS_SQL,
    "first_last": FIRST_LAST_EVENT_SQL,
    "moments": QUANTITY_MOMENTS_SQL,
    "correlation": QUANTITY_PRICE_CORRELATION_SQL,
    "percentile_exact": ORDER_PRICE_PERCENTILES_SQL,
    "pivot": STATUS_BY_PRIORITY_SQL,
    "grouping_sets": QUANTITY_GROUPING_SETS_SQL,
    "cube": QUANTITY_CUBE_SQL,
    "rollup": LINE_COUNT_ROLLUP_SQL,
    "lag_lead": EVENT_NEIGHBOURS_SQL,
    "distribution": BALANCE_DISTRIBUTION_SQL,
    "sort_global": ORDERS_BY_PRICE_SQL,
    "top_k": TOP_ORDERS_SQL,
    "union_all": STATUS_UNION_SQL,
    "union_renamed": PARTIES_SQL,
    "intersect": SHARED_NATIONS_SQL,
    "subtract": UNFINISHED_CUSTOMER_STATUS_SQL,
    "explode_rows": PART_NAME_WORDS_SQL,
    "inline_stack": LINEITEM_MEASURES_SQL,
    "map_groups": CUSTOMER_SPEND_SQL,
    "udaf_average": MEAN_PRICE_PER_STATUS_SQL,
    "map_partitions": ORDER_PRICE_BANDS_SQL,
    "pipe_rows": PIPED_NATIONS_SQL,
}
