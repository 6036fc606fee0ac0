"""DuckDB reference SQL for ``retargeted``."""

from nightledger.queries.analyses_sql import correlation_sql
from nightledger.queries.profiles_sql import profile_sql
from nightledger.queries.quality_sql import failure_counts_sql
from nightledger.queries.tables_sql import round_half_even, union_all, null_if_nan

ORDERS_LAYERED_RUN = f"""
    SELECT o_orderkey, o_custkey,
           CASE WHEN o_totalprice >= 0 AND o_totalprice < 100000 THEN 'Low'
                WHEN o_totalprice >= 100000 AND o_totalprice < 300000 THEN 'Medium'
                WHEN o_totalprice >= 300000 AND o_totalprice < 450000 THEN 'High' END AS price_band,
           CASE WHEN why = '' THEN 'silver' ELSE 'quarantine' END AS destination,
           why AS _quarantine_reason
    FROM (SELECT *, concat_ws('; ',
              CASE WHEN (o_totalprice BETWEEN 5000 AND 450000) IS NOT TRUE
                   THEN 'o_totalprice out of range' END,
              CASE WHEN (o_orderstatus IN ('F', 'O')) IS NOT TRUE
                   THEN 'o_orderstatus invalid value' END,
              CASE WHEN o_custkey IS NULL THEN 'o_custkey is null' END) AS why
          FROM (SELECT * REPLACE ({null_if_nan("o_totalprice")} AS o_totalprice) FROM orders))
    QUALIFY row_number() OVER (
        PARTITION BY o_custkey ORDER BY o_orderdate DESC NULLS LAST, o_orderkey DESC) = 1"""

_AMOUNTS = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]

_WITH_LINES = f"""
    WITH lines AS (
        SELECT *, CASE WHEN l_quantity > 0 AND l_quantity <= 10 THEN 'Small'
                       WHEN l_quantity > 10 AND l_quantity <= 30 THEN 'Medium'
                       WHEN l_quantity > 30 AND l_quantity <= 50 THEN 'Large' END AS quantity_band
        FROM (SELECT * REPLACE ({", ".join(f"{null_if_nan(name)} AS {name}" for name in _AMOUNTS)})
              FROM lineitem))"""

LINEITEM_RULE_FAILURES = _WITH_LINES + failure_counts_sql(
    "lines",
    {
        "l_quantity out of range": "l_quantity BETWEEN 1 AND 45",
        "l_extendedprice out of range": "l_extendedprice >= 1000",
        "l_discount out of range": "l_discount BETWEEN 0 AND 0.08",
        "l_returnflag invalid value": "l_returnflag IN ('A', 'N', 'R')",
        "l_partkey is null": "l_partkey IS NOT NULL",
    },
)

LINEITEM_PROFILE = _WITH_LINES + profile_sql("lines", dict.fromkeys(_AMOUNTS, "double"))

LINEITEM_CORRELATIONS = _WITH_LINES + correlation_sql("lines", _AMOUNTS, 0)

LINEITEM_FACTOR_IMPACT = _WITH_LINES + union_all(
    f"""SELECT '{factor}' AS factor_name, {factor}::VARCHAR AS factor_level,
               {round_half_even("avg(l_extendedprice)", 2)} AS avg_price,
               {round_half_even("avg(l_quantity)", 2)} AS avg_quantity, count(*) AS sample_count
        FROM lines WHERE {factor} IS NOT NULL GROUP BY {factor}"""
    for factor in ("l_returnflag", "l_linestatus", "l_linenumber", "quantity_band")
)

PART_SIZE_BANDS = f"""
    SELECT CASE WHEN p_size < 10 THEN 'Small' WHEN p_size < 25 THEN 'Medium' ELSE 'Large' END
               AS size_band,
           {round_half_even("avg(price)", 2)} AS avg_price, count(*) AS sample_count
    FROM (SELECT p_size, {null_if_nan("p_retailprice")} AS price FROM part)
    WHERE p_size BETWEEN 1 AND 50 GROUP BY size_band"""

EVENTS_LATEST_PROFILE = f"""
    WITH latest AS (
        SELECT event_type, event_id, {null_if_nan("value")} AS x FROM events
        QUALIFY row_number() OVER (
            PARTITION BY user_id, event_type
            ORDER BY ts DESC NULLS LAST, event_id DESC, x DESC NULLS LAST) = 1)
    SELECT event_type, {round_half_even("avg(x)", 2)} AS mean_value,
           {round_half_even("stddev_samp(x)", 2)} AS std_value, count(event_id) AS sample_count
    FROM unnest(['view', 'click', 'signup', 'purchase', 'error', 'refund']) AS kinds(event_type)
    LEFT JOIN latest USING (event_type) GROUP BY event_type"""
