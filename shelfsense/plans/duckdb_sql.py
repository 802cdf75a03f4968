"""Equivalent SQL (DuckDB dialect) stating what the run's queries return.

The SQL reads the raw tables (``internal_feed``, ``circana_feed``, ``nielsen_feed``,
``product_master``, ``customer_master``, ``feed_files``) registered as views under
those names, and re-derives every stage independently of Spark: cleaning with
RE2 patterns, strict date and number grammars, ISO weeks via ``%G%V``, null-safe
master joins, the max-units dedupe and the share metrics. Tests compare each
query's Spark result with the matching constant below.
"""

from __future__ import annotations

# Unicode white space and control characters, as one RE2 character class.
_SPACE = r"[\x00-\x1F\x7F\x{85}\p{Z}]"
_EDGE = r"^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$"


def _clean(x: str) -> str:
    return f"nullif(trim(regexp_replace(CAST({x} AS VARCHAR), '{_SPACE}+', ' ', 'g')), '')"


def _strip(x: str) -> str:
    return f"regexp_replace(CAST({x} AS VARCHAR), '{_EDGE}', '', 'g')"


def _date(x: str) -> str:
    s = _strip(x)
    return (
        f"CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{1,2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?)?') "
        f"THEN CAST(try_strptime(substr({s}, 1, 10), '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({s}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({s}, '\\d{{8}}') THEN CAST(try_strptime({s}, '%Y%m%d') AS DATE) END"
    )


def _number(x: str) -> str:
    s = _strip(x)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({s}), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE) "
        f"WHEN regexp_full_match(lower({s}), '\\+?inf(inity)?') THEN CAST('inf' AS DOUBLE) END"
    )


def _flag(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE lower({_strip(x)}) IN ('1', 't', 'true', 'y', 'yes') END"


def _nonan(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) > 0 THEN {_nonan(f'CAST({num} AS DOUBLE) / ({den})')} END"


_SUPPORTED = r"regexp_matches(lower(source_file), '\.(csv|csv\.gz|parquet)$')"

_TEXT_INTERNAL = {
    "upc": "upc_code", "gtin": "gtin_code", "retailer": "customer_name", "banner": "retailer_banner",
    "region": "area", "channel": "sales_channel", "category": "prod_category", "segment": "prod_segment",
    "brand": "prod_brand", "packsize": "pack_size",
}
_TEXT_CIRCANA = {
    "upc": "upc", "gtin": None, "retailer": "retailer", "banner": "banner", "region": "market",
    "channel": "channel", "category": "category", "segment": "segment", "brand": "brand", "packsize": "pack",
}
_TEXT_NIELSEN = {
    "upc": "upc", "gtin": None, "retailer": "retlr", "banner": "bnr", "region": "geo", "channel": "chnl",
    "category": "cat", "segment": "seg", "brand": "brd", "packsize": "pack_sz",
}


def _text_cols(mapping: dict[str, str | None]) -> str:
    return ", ".join(
        f"{_clean(src)} AS {dst}" if src else f"CAST(NULL AS VARCHAR) AS {dst}" for dst, src in mapping.items()
    )


HARMONIZED = f"""
harmonized AS (
  SELECT delivery_id, line_no, {_date('week_start_date')} AS retail_week_start, {_text_cols(_TEXT_INTERNAL)},
         {_number('quantity_units')} AS units, {_number('net_revenue')} AS net_sales,
         {_flag('on_promo')} AS promo_flag, {_clean('sales_org')} AS sales_org,
         'internal' AS __source, source_file AS __source_file
  FROM internal_feed WHERE {_SUPPORTED}
  UNION ALL
  SELECT delivery_id, line_no, {_date('week_start')}, {_text_cols(_TEXT_CIRCANA)},
         {_number('units')}, {_number('dollar_sales')}, {_flag('promo')}, CAST(NULL AS VARCHAR),
         'circana', source_file
  FROM circana_feed WHERE {_SUPPORTED}
  UNION ALL
  SELECT delivery_id, line_no, CAST(week_beg_dt AS DATE), {_text_cols(_TEXT_NIELSEN)},
         {_nonan('CAST(unit_sls AS DOUBLE)')}, {_nonan('CAST(net_sls AS DOUBLE)')}, promo_ind,
         CAST(NULL AS VARCHAR), 'nielsen', source_file
  FROM nielsen_feed WHERE {_SUPPORTED}
),
weeks AS (
  SELECT *, strftime(retail_week_start, '%G%V') AS fiscal_week FROM harmonized
),
pm AS (
  SELECT {_clean('upc_code')} AS upc, {_clean('prod_brand')} AS brand, {_clean('prod_segment')} AS segment,
         {_clean('prod_category')} AS category, {_clean('pack_size')} AS packsize,
         row_number() OVER () AS pm_ord
  FROM product_master
),
cm AS (
  SELECT {_clean('customer_name')} AS retailer, {_clean('retailer_banner')} AS banner,
         {_clean('area')} AS region, {_clean('sales_channel')} AS channel, row_number() OVER () AS cm_ord
  FROM customer_master
),
product_enriched AS (
  SELECT w.delivery_id, w.line_no, w.retail_week_start, w.fiscal_week, w.upc, w.gtin, w.retailer,
         w.banner, w.region, w.channel,
         coalesce(w.category, pm.category) AS category, coalesce(w.segment, pm.segment) AS segment,
         coalesce(w.brand, pm.brand) AS brand, coalesce(w.packsize, pm.packsize) AS packsize,
         w.units, w.net_sales, w.promo_flag, w.sales_org, w.__source, w.__source_file, pm.pm_ord
  FROM weeks w LEFT JOIN pm ON w.upc IS NOT DISTINCT FROM pm.upc
),
enriched AS (
  SELECT p.delivery_id, p.line_no, p.retail_week_start, p.fiscal_week, p.upc, p.gtin, p.retailer,
         coalesce(p.banner, cm.banner) AS banner, coalesce(p.region, cm.region) AS region,
         coalesce(p.channel, cm.channel) AS channel, p.category, p.segment, p.brand, p.packsize,
         p.units, p.net_sales, p.promo_flag, p.sales_org, p.__source, p.__source_file, p.pm_ord, cm.cm_ord
  FROM product_enriched p LEFT JOIN cm ON p.retailer IS NOT DISTINCT FROM cm.retailer
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY fiscal_week, upc, retailer, banner, region, channel, __source_file
      ORDER BY units DESC NULLS LAST, delivery_id ASC NULLS FIRST, line_no ASC NULLS FIRST,
               pm_ord ASC NULLS FIRST, cm_ord ASC NULLS FIRST) AS rk
  FROM enriched
),
deduped AS (SELECT * EXCLUDE (rk) FROM ranked WHERE rk = 1),
validated AS (
  SELECT *, (required_ok AND non_negative_ok) AS valid,
         nullif(concat_ws(',', CASE WHEN NOT required_ok THEN 'missing_required' END,
                               CASE WHEN NOT non_negative_ok THEN 'negative_values' END), '') AS rejection_reason
  FROM (
    SELECT *,
      (retail_week_start IS NOT NULL AND upc IS NOT NULL AND retailer IS NOT NULL AND channel IS NOT NULL
       AND units IS NOT NULL AND net_sales IS NOT NULL) AS required_ok,
      ((units IS NULL OR units >= 0) AND (net_sales IS NULL OR net_sales >= 0)) AS non_negative_ok
    FROM deduped)
),
good AS (SELECT * FROM validated WHERE valid),
curated AS (
  SELECT fiscal_week, retail_week_start, upc, gtin, brand, segment, category, packsize, retailer, banner,
         region, channel, units, net_sales, {_ratio('net_sales', 'units')} AS avg_price_per_unit, promo_flag,
         {_ratio('net_sales', 'bucket_total_sales')} AS market_share, __source, __source_file
  FROM (SELECT *, {_nonan('coalesce(sum(net_sales) OVER (PARTITION BY fiscal_week, retailer, channel, region), 0)')}
                  AS bucket_total_sales FROM good)
)"""


def _share(dims: list[str], within: str = "brand") -> str:
    bucket = ", ".join(["fiscal_week", *[d for d in dims if d != within]])
    group = ", ".join(["fiscal_week", *dims])
    return f"""
  SELECT *, {_ratio('net_sales', 'bucket_total_sales')} AS market_share FROM (
    SELECT *, {_ratio('net_sales', 'units')} AS avg_price_per_unit,
           {_nonan(f'coalesce(sum(net_sales) OVER (PARTITION BY {bucket}), 0)')} AS bucket_total_sales
    FROM (SELECT {group}, {_nonan('coalesce(sum(units), 0)')} AS units,
                 {_nonan('coalesce(sum(net_sales), 0)')} AS net_sales
          FROM good GROUP BY ALL))"""


def _with(body: str) -> str:
    return f"WITH {HARMONIZED}\n{body}"


_SHARE_COLS = (
    "fiscal_week, retailer, channel, region, brand, units, net_sales, avg_price_per_unit, "
    "bucket_total_sales, market_share"
)
_KEY = "fiscal_week, upc, retailer, banner, region, channel, __source_file"

FEED_FILE_LISTING = r"""
SELECT delivery_id, path, provider,
       CASE WHEN lower(path) LIKE '%.parquet' THEN 'parquet' ELSE 'csv' END AS format,
       lower(path) LIKE '%.csv.gz' AS compressed
FROM feed_files WHERE regexp_matches(lower(path), '\.(csv|csv\.gz|parquet)$')"""

LOAD_RAW_FEEDS = f"""
SELECT 'internal' AS __source, source_file AS __source_file, delivery_id, line_no FROM internal_feed WHERE {_SUPPORTED}
UNION ALL SELECT 'circana', source_file, delivery_id, line_no FROM circana_feed WHERE {_SUPPORTED}
UNION ALL SELECT 'nielsen', source_file, delivery_id, line_no FROM nielsen_feed WHERE {_SUPPORTED}"""

HARMONIZED_UNION = _with(
    "SELECT DISTINCT delivery_id, line_no, retail_week_start, upc, gtin, retailer, banner, region, channel, "
    "category, segment, brand, packsize, units, net_sales, promo_flag, sales_org, __source, __source_file "
    "FROM harmonized"
)
FILL_FISCAL_WEEK = _with("SELECT DISTINCT delivery_id, line_no, retail_week_start, fiscal_week FROM weeks")
ISO_FISCAL_WEEK = _with(
    "SELECT DISTINCT retail_week_start, fiscal_week FROM weeks WHERE retail_week_start IS NOT NULL"
)
PRODUCT_MASTER_CANONICAL = _with("SELECT upc, brand, segment, category, packsize FROM pm")
CUSTOMER_MASTER_CANONICAL = _with("SELECT retailer, banner, region, channel FROM cm")
ENRICH_PRODUCT = _with("SELECT delivery_id, line_no, upc, brand, segment, category, packsize FROM product_enriched")
ENRICH_CUSTOMER = _with("SELECT delivery_id, line_no, retailer, banner, region, channel FROM enriched")
DEDUPE_MAX_UNITS = _with(
    f"SELECT {_KEY}, delivery_id, line_no, units, net_sales, promo_flag, brand FROM deduped"
)
DEDUPE_KEEP_LAST = _with(f"""
SELECT {_KEY}, delivery_id, line_no, net_sales, promo_flag FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEY}
     ORDER BY delivery_id DESC, line_no DESC, pm_ord DESC NULLS LAST, cm_ord DESC NULLS LAST) AS rk2
  FROM enriched) WHERE rk2 = 1""")
CHECK_REQUIRED = _with(f"SELECT {_KEY}, required_ok FROM validated")
REJECTION_REASON = _with(f"SELECT {_KEY}, non_negative_ok, valid, rejection_reason FROM validated")
CURATED_SALES = _with("SELECT * FROM curated")
WEEKLY_BRAND_SHARE = _with(f"SELECT {_SHARE_COLS} FROM ({_share(['retailer', 'channel', 'region', 'brand'])})")
PROMO_SPLIT_SHARE = _with(
    f"SELECT {_SHARE_COLS}, promo_flag FROM ({_share(['retailer', 'channel', 'region', 'brand', 'promo_flag'])})"
)
PROVIDER_BRAND_SHARE = _with(
    f"SELECT {_SHARE_COLS}, __source FROM ({_share(['retailer', 'channel', 'region', 'brand', '__source'])})"
)
BRAND_SHARE_WITHIN_CATEGORY = _with(
    f"SELECT {_SHARE_COLS}, category FROM ({_share(['retailer', 'channel', 'region', 'category', 'brand'])})"
)
BANNER_SHARE = _with(
    f"SELECT {_SHARE_COLS.replace('retailer', 'banner')} FROM ({_share(['banner', 'channel', 'region', 'brand'])})"
)
PROMO_LIFT_BY_RETAILER = _with("""
SELECT retailer, brand, count(*) AS upc_weeks, sum(units) AS promo_units, sum(baseline) AS expected_units,
       CASE WHEN sum(baseline) <> 0 THEN sum(units) / sum(baseline) - 1 END AS lift
FROM (
  SELECT *, avg(CASE WHEN NOT promoted THEN units END) OVER (PARTITION BY retailer, brand, upc) AS baseline
  FROM (
    SELECT retailer, brand, upc, fiscal_week, sum(units) AS units, bool_or(promo_flag) AS promoted
    FROM curated WHERE promo_flag IS NOT NULL AND isfinite(units) GROUP BY ALL))
WHERE promoted AND baseline IS NOT NULL GROUP BY ALL""")
REJECTED_ROWS = _with("""
SELECT fiscal_week, retail_week_start, upc, gtin, retailer, banner, region, channel, category, segment, brand,
       packsize, units, net_sales, promo_flag, __source, __source_file, delivery_id, line_no, sales_org,
       rejection_reason
FROM validated WHERE NOT valid""")
BUCKET_TOTALS = _with(f"""
SELECT fiscal_week, retailer, channel, region, {_nonan('coalesce(sum(net_sales), 0)')} AS bucket_total_sales,
       count(*) AS rows
FROM good GROUP BY ALL""")
SINK_PARTITIONED_PARQUET = _with("SELECT fiscal_week, count(*) AS rows FROM curated GROUP BY ALL")
DISTINCT_ROWS = """
SELECT 'internal' AS provider, delivery_id, line_no, source_file, count(*) AS copies FROM internal_feed GROUP BY ALL
UNION ALL SELECT 'circana', delivery_id, line_no, source_file, count(*) FROM circana_feed GROUP BY ALL
UNION ALL SELECT 'nielsen', delivery_id, line_no, source_file, count(*) FROM nielsen_feed GROUP BY ALL"""
RUN_COUNTS = _with(f"""
SELECT * FROM (VALUES
  ('files_loaded', (SELECT count(DISTINCT __source_file) FROM harmonized)),
  ('rows_loaded', (SELECT count(*) FROM harmonized)),
  ('rows_enriched', (SELECT count(*) FROM enriched)),
  ('rows_deduplicated', (SELECT count(*) FROM deduped)),
  ('rows_evicted', (SELECT count(*) FROM enriched) - (SELECT count(*) FROM deduped)),
  ('rows_curated', (SELECT count(*) FROM good)),
  ('rows_aggregate', (SELECT count(*) FROM ({_share(['retailer', 'channel', 'region', 'brand'])}))),
  ('rows_rejected', (SELECT count(*) FROM validated WHERE NOT valid))
) t(metric, value)""")

_RAW_TEXT = (
    "SELECT unnest([upc_code, gtin_code, customer_name, retailer_banner, area, sales_channel, prod_category, "
    "prod_segment, prod_brand, pack_size]) AS raw FROM internal_feed "
    "UNION ALL SELECT unnest([upc, retailer, banner, market, channel, category, segment, brand, pack]) FROM circana_feed "
    "UNION ALL SELECT unnest([upc, retlr, bnr, geo, chnl, cat, seg, brd, pack_sz]) FROM nielsen_feed"
)
CLEAN_TEXT = f"SELECT raw, {_clean('raw')} AS cleaned FROM (SELECT DISTINCT raw FROM ({_RAW_TEXT}) WHERE raw IS NOT NULL)"
COERCE_DATE = (
    f"SELECT raw, {_date('raw')} AS parsed FROM (SELECT DISTINCT raw FROM ("
    "SELECT week_start_date AS raw FROM internal_feed UNION ALL SELECT week_start FROM circana_feed) WHERE raw IS NOT NULL)"
)
COERCE_NUMBER = (
    f"SELECT raw, {_number('raw')} AS value FROM (SELECT DISTINCT raw FROM ("
    "SELECT unnest([quantity_units, net_revenue]) AS raw FROM internal_feed "
    "UNION ALL SELECT unnest([units, dollar_sales]) FROM circana_feed) WHERE raw IS NOT NULL)"
)
COERCE_FLAG = (
    f"SELECT raw, {_flag('raw')} AS flag FROM (SELECT DISTINCT raw FROM ("
    "SELECT on_promo AS raw FROM internal_feed UNION ALL SELECT promo FROM circana_feed) WHERE raw IS NOT NULL)"
)


def _upc(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,11}}') THEN lpad({x}, 12, '0') ELSE {x} END"


_FOLD = r"translate(lower(regexp_replace(upper(retailer), '[^\p{L}\p{Nd}]+', '', 'g')), 'ς', 'σ')"
UNIFIED_SALES = _with(f"""
, names AS (SELECT retailer, nullif({_FOLD}, '') AS fold, count(*) AS n FROM good GROUP BY ALL),
spellings AS (
  SELECT retailer, CASE WHEN fold IS NULL THEN retailer
    ELSE first_value(retailer) OVER (PARTITION BY fold ORDER BY n DESC, retailer) END AS usual FROM names),
lines AS (
  SELECT DISTINCT delivery_id, line_no, fiscal_week, {_upc('upc')} AS upc, usual AS retailer, __source, units, net_sales,
         list_position(['internal', 'circana', 'nielsen'], __source) AS place
  FROM good JOIN spellings USING (retailer)),
sums AS (
  SELECT fiscal_week, upc, retailer, __source AS source, place, sum(units) AS units, sum(net_sales) AS net_sales FROM lines GROUP BY ALL)
SELECT fiscal_week, upc, retailer, source, count(*) OVER sale AS providers, units, net_sales,
       {_ratio('net_sales', 'units')} AS avg_price_per_unit
FROM sums WINDOW sale AS (PARTITION BY fiscal_week, upc, retailer)
QUALIFY place = min(place) OVER sale""")

_ATTRIBUTES = ("brand", "segment", "category", "packsize")
GOLDEN_PRODUCT_MASTER = _with(f"""
, feed AS (SELECT DISTINCT delivery_id, line_no, {_upc('upc')} AS upc, {', '.join(_ATTRIBUTES)} FROM harmonized WHERE upc IS NOT NULL),
master AS (SELECT {_upc('upc')} AS upc, {', '.join(_ATTRIBUTES)} FROM pm WHERE upc IS NOT NULL),
upcs AS (SELECT upc, bool_or(known) AS in_master FROM (SELECT upc, false AS known FROM feed UNION ALL SELECT upc, true FROM master) GROUP BY upc)
SELECT upc, {', '.join(f"""(
  SELECT value FROM (
    SELECT {a} AS value, true AS known, 0 AS vote FROM master m WHERE m.upc = upcs.upc
    UNION ALL SELECT {a}, false, 1 FROM feed f WHERE f.upc = upcs.upc)
  WHERE value IS NOT NULL GROUP BY value ORDER BY bool_or(known) DESC, sum(vote) DESC, value LIMIT 1) AS {a}""" for a in _ATTRIBUTES)}, in_master
FROM upcs""")

REPORTING_COMPLETENESS = _with("""
, lags AS (
  SELECT __source AS provider, net_sales,
         greatest(0, floor(date_diff('day', strptime(fiscal_week[:4] || '-W' || fiscal_week[5:] || '-1', '%G-W%V-%u')::DATE + 7,
                                     delivered_at::DATE) / 7.0))::INT AS lag_weeks
  FROM good JOIN feed_files USING (delivery_id) WHERE isfinite(net_sales))
SELECT *, sum(net_sales) OVER (PARTITION BY provider ORDER BY lag_weeks) / nullif(sum(net_sales) OVER (PARTITION BY provider), 0) AS cumulative_share
FROM (SELECT provider, lag_weeks, sum(net_sales) AS net_sales FROM lags GROUP BY ALL)""")

PRICE_ELASTICITY = _with("""
, item_weeks AS (
  SELECT brand, __source, retailer, upc, fiscal_week, ln(sum(net_sales) / sum(units)) AS x, ln(sum(units)) AS y
  FROM curated WHERE isfinite(units) AND isfinite(net_sales) AND units > 0 AND net_sales > 0 GROUP BY ALL),
centred AS (
  SELECT *, x - avg(x) OVER s AS dx, y - avg(y) OVER s AS dy, count(*) OVER s AS n, row_number() OVER s AS i
  FROM item_weeks WINDOW s AS (PARTITION BY brand, __source, retailer, upc))
SELECT brand, CASE WHEN sum(dx * dx) >= 1e-9 THEN sum(dx * dy) / sum(dx * dx) END AS elasticity,
       count(*) FILTER (n > 1) AS observations, count(*) FILTER (n > 1 AND i = 1) AS series
FROM centred GROUP BY brand""")

# Queries whose full result the SQL above states, by query name.
QUERY_SQL = {
    "feed_file_listing": FEED_FILE_LISTING,
    "load_raw_feeds": LOAD_RAW_FEEDS,
    "clean_text": CLEAN_TEXT,
    "coerce_date": COERCE_DATE,
    "coerce_number": COERCE_NUMBER,
    "coerce_flag": COERCE_FLAG,
    "harmonized_union": HARMONIZED_UNION,
    "product_master_canonical": PRODUCT_MASTER_CANONICAL,
    "customer_master_canonical": CUSTOMER_MASTER_CANONICAL,
    "distinct_rows": DISTINCT_ROWS,
    "iso_fiscal_week": ISO_FISCAL_WEEK,
    "fill_fiscal_week": FILL_FISCAL_WEEK,
    "enrich_product": ENRICH_PRODUCT,
    "enrich_customer": ENRICH_CUSTOMER,
    "dedupe_max_units": DEDUPE_MAX_UNITS,
    "dedupe_keep_last": DEDUPE_KEEP_LAST,
    "check_required": CHECK_REQUIRED,
    "rejection_reason": REJECTION_REASON,
    "curated_sales": CURATED_SALES,
    "weekly_brand_share": WEEKLY_BRAND_SHARE,
    "rejected_rows": REJECTED_ROWS,
    "run_counts": RUN_COUNTS,
    "bucket_totals": BUCKET_TOTALS,
    "promo_split_share": PROMO_SPLIT_SHARE,
    "provider_brand_share": PROVIDER_BRAND_SHARE,
    "brand_share_within_category": BRAND_SHARE_WITHIN_CATEGORY,
    "banner_share": BANNER_SHARE,
    "promo_lift_by_retailer": PROMO_LIFT_BY_RETAILER,
    "sink_partitioned_parquet": SINK_PARTITIONED_PARQUET,
}
