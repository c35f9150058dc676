"""SQL statements of what some jobs return, over the same tables registered
as views under their names.  They state the result independently of the
DataFrame code and are used to check it with another SQL engine."""

# Orders per year with one column per order priority.
ORDERS_PER_YEAR_BY_PRIORITY = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS year,
       count(*) FILTER (WHERE o_orderpriority = '1-URGENT') AS urgent,
       count(*) FILTER (WHERE o_orderpriority = '2-HIGH') AS high,
       count(*) FILTER (WHERE o_orderpriority = '3-MEDIUM') AS medium,
       count(*) FILTER (WHERE o_orderpriority = '4-NOT SPECIFIED') AS not_specified,
       count(*) FILTER (WHERE o_orderpriority = '5-LOW') AS low
FROM orders
GROUP BY 1
"""

# Revenue, lines and distinct orders per region and order year.
REVENUE_PER_REGION_YEAR = """
SELECT r_name, CAST(year(o_orderdate) AS INTEGER) AS year,
       sum(l_extendedprice * (1 - l_discount)) AS revenue,
       count(*) AS lines, count(DISTINCT o_orderkey) AS orders
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY 1, 2
"""

# Membership of each customer key in the customer and order tables.
CUSTOMER_KEY_SETS = """
WITH a AS (SELECT DISTINCT c_custkey AS k, true AS f FROM customer),
     b AS (SELECT DISTINCT o_custkey AS k, true AS f FROM orders)
SELECT coalesce(a.k, b.k) AS custkey,
       coalesce(a.f, false) AS in_customer,
       coalesce(b.f, false) AS in_orders,
       CASE WHEN a.f AND b.f THEN 'both'
            WHEN a.f THEN 'customer_only' ELSE 'orders_only' END AS side
FROM a FULL JOIN b ON a.k = b.k
"""

# Request ids with a present, non-empty e-mail.
NON_EMPTY_EMAILS = """
SELECT request_id, email FROM signups WHERE email IS NOT NULL AND email <> ''
"""

# Running builds over twice their estimate or over two hours on 2026-03-16.
SLOW_RUNNING_BUILDS = """
WITH b AS (SELECT DISTINCT ON (job, build_number) * FROM build_runs),
     e AS (SELECT *, (epoch_us(TIMESTAMPTZ '2026-03-16 00:00:00+00') - epoch_us(started_at)) // 1000
                     AS elapsed_ms
           FROM b WHERE building)
SELECT job, build_number, elapsed_ms, estimated_duration_ms,
       CASE WHEN estimated_duration_ms > 0 AND elapsed_ms > 2 * estimated_duration_ms
            THEN 'over_estimate' ELSE 'over_2h' END AS reason
FROM e
WHERE (estimated_duration_ms > 0 AND elapsed_ms > 2 * estimated_duration_ms)
   OR elapsed_ms > 7200000
"""

# One row per day from the first to the last order date.
ORDER_DATE_DIMENSION = """
WITH d AS (
  SELECT CAST(unnest(generate_series(CAST(min(o_orderdate) AS DATE),
                                     CAST(max(o_orderdate) AS DATE), INTERVAL 1 DAY)) AS DATE) AS date
  FROM orders)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day_of_month,
       CAST(isodow(date) AS INTEGER) AS iso_day_of_week
FROM d
"""

# Joined line items per supplier nation.
LINES_PER_SUPPLIER_NATION = """
SELECT s_nationkey, count(*) AS lines, sum(l_quantity) AS quantity,
       count(DISTINCT s_suppkey) AS suppliers
FROM lineitem JOIN supplier ON l_suppkey = s_suppkey
GROUP BY 1
"""

# Duplicate, NULL and orphan keys of the order tables.
ORDER_KEY_FINDINGS = """
SELECT 'orders' AS "table", 'duplicate_key' AS "check", CAST(o_orderkey AS VARCHAR) AS key,
       count(*) AS occurrences
FROM orders WHERE o_orderkey IS NOT NULL GROUP BY o_orderkey HAVING count(*) > 1
UNION ALL
SELECT 'lineitem', 'duplicate_key',
       CAST(l_orderkey AS VARCHAR) || ':' || CAST(l_linenumber AS VARCHAR), count(*)
FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1
UNION ALL
SELECT 'orders', 'null_key', NULL, count(*) FROM orders WHERE o_orderkey IS NULL
HAVING count(*) > 0
UNION ALL
SELECT 'lineitem', 'null_key', NULL, count(*) FROM lineitem
WHERE l_orderkey IS NULL OR l_linenumber IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'lineitem', 'orphan', CAST(l_orderkey AS VARCHAR), count(*) FROM lineitem
WHERE l_orderkey IS NOT NULL
  AND l_orderkey NOT IN (SELECT o_orderkey FROM orders WHERE o_orderkey IS NOT NULL)
GROUP BY l_orderkey
UNION ALL
SELECT 'orders', 'orphan', CAST(o_custkey AS VARCHAR), count(*) FROM orders
WHERE o_custkey IS NOT NULL
  AND o_custkey NOT IN (SELECT c_custkey FROM customer WHERE c_custkey IS NOT NULL)
GROUP BY o_custkey
"""

# Parts ranked by price within each brand.
PART_PRICE_RANKS = """
SELECT p_partkey, p_brand,
  CAST(row_number() OVER (PARTITION BY p_brand ORDER BY p_retailprice DESC, p_partkey) AS INTEGER)
    AS row_num,
  CAST(rank() OVER (PARTITION BY p_brand ORDER BY p_retailprice DESC) AS INTEGER) AS rnk,
  CAST(dense_rank() OVER (PARTITION BY p_brand ORDER BY p_retailprice DESC) AS INTEGER) AS dense_rnk,
  CAST(ntile(4) OVER (PARTITION BY p_brand ORDER BY p_retailprice DESC, p_partkey) AS INTEGER)
    AS quartile,
  100.0 * p_retailprice / sum(p_retailprice) OVER (PARTITION BY p_brand) AS share_pct,
  percent_rank() OVER (PARTITION BY p_brand ORDER BY p_retailprice DESC) AS pct_rank
FROM part
"""

# Retry plan for each distinct failed delivery attempt.
EMAIL_RETRY_STEPS = """
WITH a AS (SELECT DISTINCT ON (message_id, retries) * FROM deliveries)
SELECT message_id, retries,
       CASE WHEN retries < 3 THEN 'retry' ELSE 'give_up' END AS action,
       CASE WHEN retries < 3 THEN retries + 1 END AS next_retries,
       CASE WHEN retries < 3 THEN (retries + 1) * (retries + 1) END AS wait_s,
       CASE WHEN retries < 3 THEN CASE WHEN priority IN (1, 2) THEN priority + 1 ELSE priority END
       END AS next_priority
FROM a WHERE NOT coalesce(success, false)
"""

# Unconsumed records per consumer group and partition.
CONSUMER_GROUP_BACKLOG = """
WITH c AS (
  SELECT group_id, topic, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY commit_time DESC, committed_offset DESC) AS rn
    FROM consumer_commits) WHERE rn = 1),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY 1, 2)
SELECT c.group_id, c.topic, c."partition", c.committed_offset,
       coalesce(e.end_offset, 0) AS end_offset,
       greatest(coalesce(e.end_offset, 0) - c.committed_offset, 0) AS lag,
       greatest(coalesce(e.end_offset, 0) - c.committed_offset, 0) > 10000 AS alert
FROM c LEFT JOIN e ON c.topic = e.topic AND c."partition" = e."partition"
"""

# Customer rows and columns visible to analyst_7 (nations 7 and 8, no balance).
ANALYST_CUSTOMER_ROWS = """
SELECT c_custkey, c_name, c_nationkey, c_mktsegment FROM customer WHERE c_nationkey IN (7, 8)
"""

# Error events per day with mean and maximum value.
ERROR_EVENTS_PER_DAY = """
SELECT CAST(ts AS DATE) AS day, count(*) AS errors, avg(value) AS mean_value,
       max(value) AS max_value
FROM events WHERE event_type = 'error'
GROUP BY 1
"""

# Queue wait statistics per CI job, each build once.
QUEUE_WAIT_PER_JOB = """
WITH b AS (SELECT DISTINCT ON (job, build_number) * FROM build_runs)
SELECT job, count(*) AS builds, avg(queue_wait_ms) AS mean_wait_ms,
       quantile_cont(queue_wait_ms, 0.95) AS p95_wait_ms, max(queue_wait_ms) AS max_wait_ms
FROM b GROUP BY job
"""

# Log lines and bytes per service and retention tier as of 2026-04-05.
LOG_LINES_PER_RETENTION_TIER = """
SELECT split_part(stream, '/', 1) AS service,
       CASE WHEN split_part(stream, '/', 1) = 'ci-controller'
                 AND ingestion_time <= TIMESTAMPTZ '2026-04-05 00:00:00+00' - INTERVAL 30 DAY
            THEN 'expired'
            WHEN ingestion_time <= TIMESTAMPTZ '2026-04-05 00:00:00+00' - INTERVAL 90 DAY THEN 'archive'
            WHEN ingestion_time <= TIMESTAMPTZ '2026-04-05 00:00:00+00' - INTERVAL 30 DAY
            THEN 'infrequent'
            ELSE 'standard' END AS tier,
       count(*) AS lines, CAST(sum(strlen(message)) AS BIGINT) AS bytes
FROM app_log_lines
GROUP BY 1, 2
"""

# Serverless invocation report per function from REPORT lines.
INVOCATIONS_PER_FUNCTION = """
WITH r AS (SELECT DISTINCT stream, seq, message FROM app_log_lines
           WHERE message LIKE 'REPORT RequestId:%'),
f AS (SELECT split_part(stream, '/', 1) AS function,
             TRY_CAST(regexp_extract(message, '\\tDuration: ([0-9.]+) ms', 1) AS DOUBLE) AS duration,
             CASE WHEN regexp_matches(message, '\\tInit Duration: [0-9.]+ ms')
                  THEN CAST(regexp_extract(message, '\\tInit Duration: ([0-9.]+) ms', 1) AS DOUBLE)
             END AS init,
             TRY_CAST(regexp_extract(message, '\\tMemory Size: ([0-9]+) MB', 1) AS DOUBLE) AS size,
             TRY_CAST(regexp_extract(message, '\\tMax Memory Used: ([0-9]+) MB', 1) AS DOUBLE) AS used
      FROM r)
SELECT function, count(*) AS invocations, count(init) AS cold_starts, avg(init) AS mean_init_ms,
       max(init) AS max_init_ms, avg(duration) AS mean_duration_ms,
       avg(100.0 * used / size) AS mean_memory_pct, max(100.0 * used / size) AS max_memory_pct
FROM f GROUP BY function
"""

# Records of each partition from the first offset logged at or after 2026-03-09.
REPLAYED_RECORDS = """
WITH f AS (SELECT topic, "partition", min("offset") AS o FROM topic_records
           WHERE "timestamp" >= TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY 1, 2)
SELECT DISTINCT t.topic, t."partition", t."offset", t."timestamp", t.key, t.value
FROM topic_records t JOIN f ON t.topic = f.topic AND t."partition" = f."partition"
WHERE t."offset" >= f.o
"""

# Newest value per topic and record key; a NULL value deletes the key.
LATEST_VALUE_PER_KEY = """
WITH r AS (SELECT topic, decode(key) AS k, "partition", "offset", "timestamp", value
           FROM topic_records WHERE key IS NOT NULL AND octet_length(key) > 0),
b AS (SELECT *, row_number() OVER (PARTITION BY topic, k ORDER BY "offset" DESC, "partition" DESC)
             AS rn FROM r)
SELECT topic, k AS key, "partition", "offset", "timestamp", decode(value) AS value
FROM b WHERE rn = 1 AND value IS NOT NULL
"""

# Partitions per topic from the peak minute's bytes.
PARTITIONS_PER_TOPIC = """
WITH p AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records),
m AS (SELECT topic, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS minute,
             sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS bytes
      FROM p GROUP BY 1, 2)
SELECT topic, max(bytes) / 60 / 1000000.0 AS peak_mb_s,
       CAST(greatest(ceil(max(bytes) / 60 / 1000000.0 / 10 * 1.5), 1) AS INTEGER) AS partitions
FROM m GROUP BY topic
"""

# Latest build of each job and whether its last completed build failed.
LATEST_BUILD_PER_JOB = """
WITH b AS (SELECT DISTINCT ON (job, build_number) * FROM build_runs),
l AS (SELECT *, row_number() OVER (PARTITION BY job ORDER BY started_at DESC, build_number DESC)
             AS rn FROM b),
d AS (SELECT job, result,
             row_number() OVER (PARTITION BY job ORDER BY started_at DESC, build_number DESC) AS rn
      FROM b WHERE NOT building)
SELECT l.job, l.build_number, l.started_at, l.building, l.result, l.duration_ms,
       coalesce(d.result = 'FAILURE', false) AS last_failed
FROM l LEFT JOIN d ON l.job = d.job AND d.rn = 1
WHERE l.rn = 1
"""

# Texts held by two or more documents.
DUPLICATE_TEXTS = """
SELECT md5(text) AS text_md5, count(*) AS copies, list_sort(list(doc_id)) AS doc_ids
FROM documents WHERE text IS NOT NULL
GROUP BY text HAVING count(*) >= 2
"""

# Sign-ups with masked user name, e-mail and birth date.
MASKED_SIGNUPS = """
SELECT request_id,
       CASE WHEN username IS NULL THEN NULL WHEN length(username) < 3 THEN 'XXXX'
            ELSE substr(username, 1, 1) || 'XXXX' || substr(username, length(username), 1) END
         AS username,
       CASE WHEN email IS NULL THEN NULL WHEN email = '' THEN ''
            ELSE substr(email, 1, 1) || 'XXX@XXXX.com' END AS email,
       CASE WHEN birth_date IS NOT NULL THEN TIMESTAMPTZ '1900-01-01 00:00:00+00' END AS birth_date,
       submitted_at
FROM signups
"""

# Delivery attempts, outcomes and still-failing messages per priority.
DELIVERY_STATS_PER_PRIORITY = """
WITH a AS (SELECT DISTINCT ON (message_id, retries) * FROM deliveries),
last AS (SELECT message_id, success AS last_success FROM (
           SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY retries DESC) AS rn FROM a)
         WHERE rn = 1),
mp AS (SELECT priority, message_id, bool_or(coalesce(success, false)) AS any_ok
       FROM a GROUP BY 1, 2),
u AS (SELECT mp.priority, count(*) AS undelivered FROM mp JOIN last USING (message_id)
      WHERE NOT mp.any_ok AND NOT coalesce(last.last_success, false) GROUP BY 1)
SELECT a.priority, count(*) AS attempts,
       count(*) FILTER (WHERE coalesce(success, false)) AS sent,
       count(*) FILTER (WHERE NOT coalesce(success, false)) AS failed,
       avg(duration_ms) AS mean_duration_ms, coalesce(max(u.undelivered), 0) AS undelivered
FROM a LEFT JOIN u ON a.priority = u.priority
GROUP BY a.priority
"""

# Each customer row with its orders sorted by date then key (empty if none).
CUSTOMER_ORDER_LISTS = """
WITH o AS (
  SELECT o_custkey,
         list(struct_pack(o_orderkey := o_orderkey, o_orderdate := o_orderdate,
                          o_totalprice := o_totalprice)
              ORDER BY o_orderdate NULLS FIRST, o_orderkey NULLS FIRST) AS orders
  FROM orders GROUP BY o_custkey)
SELECT c.c_custkey, c.c_name, CAST(coalesce(len(o.orders), 0) AS INTEGER) AS order_count,
       coalesce(o.orders, []) AS orders
FROM customer c LEFT JOIN o ON c.c_custkey = o.o_custkey
"""

# Duplicate and empty document keys, and change-feed keys without a document.
PRODUCT_KEY_FINDINGS = """
SELECT 'duplicate' AS "check", doc_key AS key, count(*) AS occurrences
FROM product_docs WHERE doc_key IS NOT NULL AND doc_key <> ''
GROUP BY doc_key HAVING count(*) > 1
UNION ALL
SELECT 'null', NULL, count(*) FROM product_docs WHERE doc_key IS NULL OR doc_key = ''
HAVING count(*) > 0
UNION ALL
SELECT 'orphan', product_key, count(DISTINCT change_seq) FROM product_changes
WHERE product_key NOT IN (SELECT doc_key FROM product_docs WHERE doc_key IS NOT NULL)
GROUP BY product_key
"""

# One alert per distinct log line and matching rule (literal or regex).
LINE_ALERTS = """
WITH l AS (SELECT DISTINCT stream, seq, ingestion_time, message FROM app_log_lines),
r(rule, kind, severity) AS (VALUES
  ('OutOfMemoryError', 'literal', 'CRITICAL'),
  ('hudson.remoting.ChannelClosedException', 'literal', 'HIGH'),
  ('ExecutorStepExecution$PlaceholderTask', 'literal', 'MEDIUM'),
  ('java.lang.OutOfMemoryError', 'literal', 'CRITICAL'),
  ('Connection refused', 'literal', 'HIGH'),
  ('Agent went offline during the build', 'literal', 'HIGH'),
  ('Build step.*failed with exception', 'regex', 'MEDIUM'),
  ('ERROR.*Authentication failed', 'regex', 'HIGH'))
SELECT l.stream, l.seq, r.rule, r.severity, r.severity IN ('CRITICAL', 'HIGH') AS notify,
       l.ingestion_time AS alert_time
FROM l JOIN r ON CASE WHEN r.kind = 'literal' THEN contains(l.message, r.rule)
                      ELSE regexp_matches(l.message, r.rule) END
"""

# First day actual or straight-line forecast CI spend reaches 50, 80 and 100% of 400.
CI_BUDGET_FIRST_DAYS = """
WITH b AS (SELECT DISTINCT ON (job, build_number) * FROM build_runs),
d AS (SELECT CAST(started_at AS DATE) AS day,
             sum(CASE WHEN NOT building THEN duration_ms / 60000.0 * 0.008 ELSE 0 END) AS spend
      FROM b GROUP BY 1),
p AS (SELECT min(day) AS d0, max(day) AS d1 FROM d),
r AS (SELECT d.day, sum(spend) OVER (ORDER BY d.day) AS actual,
             (d.day - p.d0) + 1 AS elapsed, (p.d1 - p.d0) + 1 AS days
      FROM d CROSS JOIN p),
v AS (SELECT day, 'actual' AS kind, actual AS v FROM r
      UNION ALL SELECT day, 'forecast', actual / elapsed * days FROM r),
t(share_pct, kind) AS (VALUES (50, 'actual'), (50, 'forecast'), (80, 'actual'),
                              (80, 'forecast'), (100, 'actual'), (100, 'forecast'))
SELECT t.share_pct, t.kind, min(v.day) FILTER (WHERE v.v >= t.share_pct / 100.0 * 400) AS first_day
FROM t LEFT JOIN v ON t.kind = v.kind
GROUP BY 1, 2
"""

# Sign-up validation: first failed rule, normalised user name, e-mail and age.
VALIDATED_SIGNUPS = """
WITH s AS (SELECT DISTINCT ON (request_id) * FROM signups),
e AS (SELECT *, CASE
  WHEN username IS NULL OR regexp_replace(username, '^\\s+|\\s+$', '', 'g') = '' THEN 'empty_username'
  WHEN email IS NULL OR regexp_replace(email, '^\\s+|\\s+$', '', 'g') = '' THEN 'empty_email'
  WHEN birth_date IS NULL THEN 'missing_birth_date'
  WHEN NOT regexp_full_match(username, '[a-zA-Z0-9]{3,20}') THEN 'invalid_username'
  WHEN NOT regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}')
    THEN 'invalid_email'
  WHEN (epoch_us(submitted_at) - epoch_us(birth_date)) / 3.6e9 / 24 / 365 < 13 THEN 'underage'
  END AS error
  FROM s)
SELECT request_id, error,
  CASE WHEN error IS NULL THEN regexp_replace(username, '^\\s+|\\s+$', '', 'g') ELSE username END
    AS username,
  CASE WHEN error IS NULL THEN lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) ELSE email END
    AS email,
  CASE WHEN error IS NULL THEN CAST(year(submitted_at) - year(birth_date)
    - CASE WHEN dayofyear(submitted_at) < dayofyear(birth_date) THEN 1 ELSE 0 END AS INTEGER) END
    AS age
FROM e
"""

# People who signed up more than once, by normalised e-mail among valid requests.
REPEAT_SIGNUPS = """
WITH v AS (""" + VALIDATED_SIGNUPS + """),
s AS (SELECT DISTINCT ON (request_id) request_id, submitted_at FROM signups)
SELECT email, count(DISTINCT v.request_id) AS requests, list_sort(list(DISTINCT username)) AS usernames,
       min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM v JOIN s USING (request_id)
WHERE error IS NULL
GROUP BY email HAVING count(DISTINCT v.request_id) > 1
"""

# The product table after every change, newest change per key winning.
APPLIED_PRODUCT_CHANGES = """
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM product_changes),
l AS (SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY change_seq DESC) AS rn FROM c)
SELECT product_key, json_extract_string(after, '$.name') AS name,
       TRY_CAST(json_extract(after, '$.unit_price') AS DOUBLE) AS unit_price,
       json_extract_string(after, '$.category') AS category,
       change_seq AS last_change_seq, changed_at AS last_changed_at
FROM l WHERE rn = 1 AND lower(op) <> 'd'
"""

# The product table as it stood at 2026-03-09 00:00 UTC.
PRODUCTS_AT_2026_03_09 = """
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM product_changes
           WHERE changed_at <= TIMESTAMPTZ '2026-03-09 00:00:00+00'),
l AS (SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY change_seq DESC) AS rn FROM c)
SELECT product_key, json_extract_string(after, '$.name') AS name,
       TRY_CAST(json_extract(after, '$.unit_price') AS DOUBLE) AS unit_price,
       json_extract_string(after, '$.category') AS category,
       change_seq AS last_change_seq, changed_at AS last_changed_at
FROM l WHERE rn = 1 AND lower(op) <> 'd'
"""

# Next product table: no price deleted, toys 10% dearer and stamped 2026-03-16.
REPRICED_PRODUCTS = """
WITH p AS (""" + APPLIED_PRODUCT_CHANGES + """)
SELECT product_key, name,
       CASE WHEN category = 'toys' THEN unit_price * 1.1 ELSE unit_price END AS unit_price,
       category,
       CASE WHEN category = 'toys' THEN TIMESTAMPTZ '2026-03-16 00:00:00+00'
            ELSE last_changed_at END AS modified_at
FROM p WHERE unit_price IS NOT NULL
"""

# Lower-cased white-space separated words over all documents.
WORDS = """
SELECT w AS word, count(*) AS occurrences
FROM (SELECT unnest(string_split_regex(lower(text), '\\s+')) AS w FROM documents)
WHERE w <> ''
GROUP BY w
"""

# Facet counts by language and source over documents holding the token 'de'.
FACETS_FOR_DE = """
WITH h AS (SELECT * FROM documents
           WHERE list_contains(list_transform(regexp_extract_all(text, '[\\p{L}\\p{N}]+'),
                                              lambda x: lower(x)), 'de'))
SELECT 'lang' AS facet, lang AS value, count(*) AS hits FROM h GROUP BY lang
UNION ALL
SELECT 'source', source, count(*) FROM h GROUP BY source
"""

# Top ten documents for the terms 'the' and 'und' by TF-IDF.
TFIDF_THE_UND = """
WITH t AS (SELECT doc_id, lower(tok) AS token
           FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[\\p{L}\\p{N}]+')) AS tok
                 FROM documents)),
p AS (SELECT token, doc_id, count(*) AS tf FROM t WHERE token IN ('the', 'und') GROUP BY 1, 2),
d AS (SELECT token, count(*) AS df FROM p GROUP BY 1),
n AS (SELECT count(*) AS n FROM documents),
s AS (SELECT doc_id, sum(tf * ln((n.n + 1.0) / (df + 1.0))) AS score,
             CAST(count(*) AS INTEGER) AS matched_terms
      FROM p JOIN d USING (token) CROSS JOIN n GROUP BY doc_id)
SELECT CAST(row_number() OVER (ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score,
       matched_terms
FROM s ORDER BY score DESC, doc_id LIMIT 10
"""

# One JSON record of messages in turn order per conversation.
CHAT_RECORDS = """
SELECT conv_id, CAST(count(*) AS INTEGER) AS turns,
       CAST(to_json(struct_pack(messages := list(struct_pack(role := role, content := text)
            ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST))) AS VARCHAR) AS record
FROM conversations GROUP BY conv_id
"""

# The part table in its new schema (price rounded half up on its written decimal).
CONFORMED_PARTS = """
SELECT p_partkey, p_name, p_brand, TRY_CAST(p_size AS BIGINT) AS p_size,
       CAST(round(TRY_CAST(CAST(p_retailprice AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2))
         AS p_retailprice,
       CAST(NULL AS VARCHAR) AS p_comment
FROM part
"""

# Suppliers of bolts of three brands.
BOLT_SUPPLIERS = """
SELECT s_suppkey, s_name, n_name AS nation, count(DISTINCT l_partkey) AS parts,
       CAST(sum(l_quantity) AS DOUBLE) AS quantity
FROM lineitem
JOIN (SELECT DISTINCT s_suppkey, s_name, s_nationkey FROM supplier) ON s_suppkey = l_suppkey
LEFT JOIN (SELECT DISTINCT n_nationkey, n_name FROM nation) ON n_nationkey = s_nationkey
WHERE l_partkey IN (SELECT p_partkey FROM part WHERE p_name ILIKE '%bolt%'
                    AND p_brand IN ('Brand#3', 'Brand#4', 'Brand#17'))
GROUP BY ALL
"""
