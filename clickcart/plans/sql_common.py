"""Shared SQL building blocks of the DuckDB check queries.

The check queries restate what a job computes in plain SQL over the raw
tables (registered as views under their table names); tests compare each job
with its query. They are written for clarity, not speed.
"""

# Clean events, item categories, the exact cutoff, and category rows.
BASE_CTES = """
clean AS (
  SELECT make_timestamp(timestamp * 1000) AS ts, timestamp AS ms, visitorid, event, itemid,
         CASE WHEN event = 'transaction' THEN 1 ELSE 0 END AS label
  FROM visitor_events WHERE timestamp IS NOT NULL),
cats AS (
  SELECT DISTINCT itemid, CAST(value AS BIGINT) AS category_id
  FROM (SELECT * FROM item_properties_1 UNION ALL SELECT * FROM item_properties_2)
  WHERE property = 'categoryid'),
cut AS (
  SELECT max(ts) AS cutoff FROM (
    SELECT ts, row_number() OVER (ORDER BY ts) - 1 AS pos, count(*) OVER () AS n FROM clean)
  WHERE pos = floor(0.8 * (n - 1))),
tagged AS (
  SELECT clean.*, CASE WHEN ts <= cutoff THEN 'train' ELSE 'test' END AS split FROM clean, cut),
rows_ AS (
  SELECT t.*, coalesce(c.category_id, -1) AS category_id
  FROM tagged t LEFT JOIN cats c USING (itemid)),
train_rows AS (SELECT * FROM rows_ WHERE split = 'train'),
test_rows AS (SELECT * FROM rows_ WHERE split = 'test')
"""


def with_base(body: str) -> str:
    """Prefix a query body with the shared CTEs (the body may add more CTEs after a comma)."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + BASE_CTES + ",\n" + body[5:]
    return "WITH " + BASE_CTES + "\n" + body
