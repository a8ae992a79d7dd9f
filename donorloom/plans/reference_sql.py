"""Reference SQL of the jobs, for checking them with an independent engine.

Each constant is a standalone query in DuckDB's dialect over the raw tables
registered as views under their names (``gift_raw``, ``source_code_raw``,
``budget_raw``, ``delete_lookup``, ``response_curve``).  They state what the
jobs in :mod:`donorloom.plans.jobs` return, written without any of the
library's code, so a test can run both and compare the rows.
"""

# Fiscal start month of each tenant, as a SQL CASE over ``client``.
FIRST_MONTH_SQL = "CASE client WHEN 'bluefen' THEN 7 WHEN 'corvid' THEN 1 WHEN 'lantern' THEN 10 ELSE 1 END"


def _fy(date: str, fm: str = FIRST_MONTH_SQL) -> str:
    return (f"CAST(CASE WHEN ({fm}) <> 1 AND month({date}) >= ({fm}) "
            f"THEN year({date}) + 1 ELSE year({date}) END AS INTEGER)")


def _nz(col: str) -> str:
    return f"CASE WHEN {col} IN ('nan', 'None', '') THEN NULL ELSE {col} END"


# Cleaned gifts: one row per surviving gift (a WITH-able query body).
CLEAN_GIFTS_BODY = f"""
SELECT gift_bronze_sk, client, gift_id, donor_id, gift_date, gift_amount, source_code, campaign_code,
       campaign_name, package_id, list_code, state, zip_code, payment_method, update_ts,
       {_fy('gift_date')} AS gift_fy,
       CAST(month(gift_date) AS BIGINT) AS gift_month, CAST(year(gift_date) AS BIGINT) AS gift_cy
FROM (
  SELECT *, row_number() OVER (PARTITION BY client, gift_id
                               ORDER BY update_ts DESC NULLS LAST, gift_bronze_sk DESC) AS rn
  FROM (
    SELECT gift_bronze_sk, client,
           CASE WHEN gid IS NULL OR gid IN ('nan', 'None', '') THEN '_' || CAST(gift_bronze_sk AS VARCHAR)
                ELSE gid END AS gift_id,
           NULLIF(regexp_replace({_nz('DonorID')}, '\\.0$', ''), '') AS donor_id,
           GiftDate AS gift_date, GiftAmount AS gift_amount,
           {_nz('SourceCode')} AS source_code, {_nz('CampaignCode')} AS campaign_code,
           {_nz('CampaignName')} AS campaign_name, {_nz('PackageID')} AS package_id,
           regexp_replace({_nz('ListCode')}, '\\.0$', '') AS list_code,
           {_nz('State')} AS state, {_nz('ZipCode')} AS zip_code, {_nz('PaymentMethod')} AS payment_method,
           _update_ts AS update_ts
    FROM (SELECT *, CASE WHEN GiftID IS NULL OR GiftID IN ('nan', 'None') THEN Gift_ID ELSE GiftID END AS gid
          FROM gift_raw) r
  ) c
) w
WHERE rn = 1 AND donor_id IS NOT NULL AND gift_amount IS NOT NULL AND gift_amount <> 0
  AND gift_date IS NOT NULL AND CAST(gift_date AS DATE) <> DATE '1970-01-01'
"""

CLEAN_GIFTS = CLEAN_GIFTS_BODY
GIFT_STREAM_UPSERT = ("SELECT gift_bronze_sk, client, gift_id, donor_id, gift_date, gift_amount, update_ts FROM ("
                      + CLEAN_GIFTS_BODY + ")")


def with_clean(select: str) -> str:
    """A query over the cleaned gifts, available as ``clean_gifts``."""
    return f"WITH clean_gifts AS ({CLEAN_GIFTS_BODY})\n{select}"


DONOR_TABLE = with_clean(f"""
, ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY client, donor_id ORDER BY gift_date, gift_amount DESC, gift_id) AS fr,
    row_number() OVER (PARTITION BY client, donor_id
                       ORDER BY gift_date DESC, gift_amount DESC, gift_id DESC) AS lr
  FROM clean_gifts)
SELECT a.client, a.donor_id, a.gifts, a.min_gift_amount, a.max_gift_amount, a.donor_average_gift,
       f.gift_date AS first_gift_date, {_fy('f.gift_date', FIRST_MONTH_SQL.replace('client', 'a.client'))} AS join_fy,
       CAST(year(f.gift_date) AS INTEGER) AS join_cy,
       CAST(l.gift_date AS DATE) AS last_gift_date, l.state AS state_last_gift,
       l.zip_code AS zip_code_last_gift, a.min_major_gift_date, a.max_major_gift_date,
       CAST(10000 AS DOUBLE) AS major_gift_definition,
       (date_diff('day', CAST(f.gift_date AS DATE), CAST(l.gift_date AS DATE)) + 1) / 365.0 AS lifespan,
       CASE WHEN (date_diff('day', CAST(f.gift_date AS DATE), CAST(l.gift_date AS DATE)) + 1) / 365.0 >= 2
            THEN '1' ELSE '0' END AS core_donor
FROM (SELECT client, donor_id, count(*) AS gifts, min(gift_amount) AS min_gift_amount,
             max(gift_amount) AS max_gift_amount, CAST(sum(CAST(gift_amount AS DECIMAL(38, 10))) AS DOUBLE) / count(gift_amount) AS donor_average_gift,
             min(gift_date) FILTER (WHERE gift_amount >= 10000) AS min_major_gift_date,
             max(gift_date) FILTER (WHERE gift_amount >= 10000) AS max_major_gift_date
      FROM clean_gifts GROUP BY client, donor_id) a
JOIN ranked f ON f.client = a.client AND f.donor_id = a.donor_id AND f.fr = 1
JOIN ranked l ON l.client = a.client AND l.donor_id = a.donor_id AND l.lr = 1
""".replace("\n, ranked", ", ranked", 1))


RUN_TS = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
MARK_TS = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

# Gift id of a raw record as resolved from its two spellings (null when missing).
GID_SQL = ("CASE WHEN (CASE WHEN GiftID IS NULL OR GiftID IN ('nan', 'None') THEN Gift_ID ELSE GiftID END) "
           "IN ('nan', 'None', '') THEN NULL "
           "ELSE (CASE WHEN GiftID IS NULL OR GiftID IN ('nan', 'None') THEN Gift_ID ELSE GiftID END) END")
KEY_SQL = f"coalesce({GID_SQL}, '_' || CAST(gift_bronze_sk AS VARCHAR))"
DONOR_SQL = f"NULLIF(regexp_replace({_nz('DonorID')}, '\\.0$', ''), '')"

# Parsed mail date: ISO first 10 characters, else month/day/year before a space.
MAIL_DATE_SQL = ("coalesce(CASE WHEN regexp_matches(substr(MailDate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
                 "THEN try_strptime(substr(MailDate, 1, 10), '%Y-%m-%d') END, "
                 "CASE WHEN regexp_matches(split_part(MailDate, ' ', 1), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
                 "THEN try_strptime(split_part(MailDate, ' ', 1), '%m/%d/%Y') END)")

DEDUPE_GIFTS = f"""
SELECT gift_bronze_sk, client, gift_id, GiftAmount, DonorID, _update_ts FROM (
  SELECT * EXCLUDE (Gift_ID), row_number() OVER (PARTITION BY client, {KEY_SQL}
                               ORDER BY _update_ts DESC NULLS LAST, gift_bronze_sk DESC) AS rn,
         {GID_SQL} AS gift_id
  FROM gift_raw) WHERE rn = 1
"""

ASSIGN_MISSING_IDS = f"""
SELECT gift_bronze_sk, client, {KEY_SQL} AS gift_id, {GID_SQL} IS NOT NULL AS has_real_id FROM gift_raw
"""

MERGE_ALIAS_COLUMNS = """
SELECT gift_bronze_sk, client,
       CASE WHEN GiftID IS NULL OR GiftID = 'nan' THEN Gift_ID ELSE GiftID END AS gift_id FROM gift_raw
"""

NULLIFY_SENTINELS = "SELECT gift_bronze_sk, client, " + ", ".join(
    f"{_nz(c)} AS {c}" for c in ("GiftID", "Gift_ID", "DonorID")) + ", GiftAmount, " + ", ".join(
    f"{_nz(c)} AS {c}" for c in ("SourceCode", "CampaignCode", "CampaignName", "PackageID", "ListCode",
                                 "State", "ZipCode", "PaymentMethod")) + " FROM gift_raw"

NORMALIZE_HEADERS = """
SELECT gift_bronze_sk, client, coalesce(GiftID, Gift_ID) AS gift_id, DonorID AS donor_id, GiftDate AS gift_date,
       GiftAmount AS gift_amount, SourceCode AS source_code, CampaignCode AS campaign_code,
       CampaignName AS campaign_name, PackageID AS package_id, ListCode AS list_code, State AS state,
       ZipCode AS zip_code, PaymentMethod AS payment_method, _update_ts, data_processed_at
FROM gift_raw
"""

DROP_ZERO_GIFTS = "SELECT gift_bronze_sk, client, GiftID, GiftAmount FROM gift_raw WHERE GiftAmount <> 0"

DROP_EPOCH_DATES = """
SELECT gift_bronze_sk, client, GiftDate FROM gift_raw
WHERE GiftDate IS NOT NULL AND CAST(GiftDate AS DATE) <> DATE '1970-01-01'
"""

GIFT_CALENDAR = f"""
SELECT gift_bronze_sk, client, GiftDate AS gift_date, {_fy('GiftDate')} AS gift_fy,
       CAST(year(GiftDate) AS BIGINT) AS gift_cy, CAST(month(GiftDate) AS BIGINT) AS gift_month
FROM gift_raw WHERE GiftDate IS NOT NULL
"""

STRIP_FLOAT_SUFFIX = """
SELECT gift_bronze_sk, regexp_replace(DonorID, '\\.0$', '') AS donor_id,
       regexp_replace(ListCode, '\\.0+$', '') AS list_code FROM gift_raw
"""

PAD_SOURCE_CODE = """
SELECT gift_bronze_sk,
       CASE WHEN length(replace(SourceCode, 'nan', '')) < 14 THEN rpad(replace(SourceCode, 'nan', ''), 14, 'X')
            ELSE replace(SourceCode, 'nan', '') END AS source_code
FROM gift_raw
"""

LOAD_GIFTS_SINCE_WATERMARK = f"SELECT * FROM gift_raw WHERE _update_ts IS NULL OR _update_ts > {MARK_TS}"

DONOR_GIFT_PROFILE = f"""
WITH rec AS (SELECT gift_bronze_sk, client, {DONOR_SQL} AS donor_id, GiftDate, {GID_SQL} AS gid FROM gift_raw),
prof AS (SELECT client, donor_id, min(GiftDate) AS first_gift_date, count(*) AS n, count(DISTINCT gid) AS ids
         FROM rec WHERE donor_id IS NOT NULL AND GiftDate IS NOT NULL
                    AND CAST(GiftDate AS DATE) <> DATE '1970-01-01'
         GROUP BY client, donor_id)
SELECT r.gift_bronze_sk, r.client, r.donor_id, p.first_gift_date,
       CASE WHEN p.n IS NULL THEN NULL WHEN p.n > 1 THEN 'Multi' ELSE 'Single' END AS donor_group,
       CASE WHEN p.n IS NULL THEN NULL WHEN p.ids > 1 THEN 'Multi' ELSE 'Single' END AS gift_history
FROM rec r LEFT JOIN prof p ON p.client = r.client AND p.donor_id = r.donor_id
"""

GIFT_DATE_RANGE = with_clean("""
SELECT client, min(gift_date) AS min_gift_date, max(gift_date) AS max_gift_date FROM clean_gifts GROUP BY client
""")

DONOR_BASE = with_clean("SELECT DISTINCT client, donor_id, state, zip_code FROM clean_gifts")

KEEP_DATED_CODES = f"""
SELECT client, SourceCode AS source_code, mail_date, fy FROM (
  SELECT *, {MAIL_DATE_SQL} AS mail_date, {_fy(MAIL_DATE_SQL)} AS fy FROM source_code_raw)
WHERE mail_date IS NOT NULL AND fy > 1900
"""

KEEP_CODED_ROWS = """
SELECT client, SourceCode, CampaignCode, PackageCode, Quantity FROM source_code_raw
WHERE CampaignCode IS NOT NULL AND CampaignCode NOT IN ('', ' ') AND PackageCode IS NOT NULL
  AND PackageCode NOT IN ('', ' ')
"""

ROLLUP_QUANTITY = """
SELECT client, SourceCode AS source_code, sum(Quantity) AS quantity, count(*) AS rows
FROM source_code_raw GROUP BY client, SourceCode
"""

SYNTH_PACKAGE_CODES = f"""
SELECT DISTINCT client, CampaignCode AS campaign_code, PackageCode AS package_code,
       CampaignCode || PackageCode || 'XXX' AS source_code, CAST(NULL AS BIGINT) AS quantity
FROM ({KEEP_CODED_ROWS})
"""

SYNTH_LANDING_CODES = f"""
SELECT DISTINCT client, CampaignCode AS campaign_code, 'LAND' AS package_code,
       CampaignCode || 'LANDXXX' AS source_code
FROM ({KEEP_CODED_ROWS})
"""

PARSE_MAIL_DATE = f"""
SELECT client, SourceCode AS source_code, MailDate AS mail_date_text, {MAIL_DATE_SQL} AS mail_date
FROM source_code_raw
"""

_DEFAULT_NAME = (f"CASE WHEN CampaignName IS NOT NULL THEN CampaignName "
                 f"WHEN ({MAIL_DATE_SQL}) IS NOT NULL THEN 'FY' || lpad(CAST(({_fy(MAIL_DATE_SQL)}) % 100 AS VARCHAR), 2, '0') "
                 f"|| '_' || strftime({MAIL_DATE_SQL}, '%B') || '_' || coalesce(PackageName, '') END")

DEFAULT_CAMPAIGN_NAME = f"SELECT client, SourceCode AS source_code, {_DEFAULT_NAME} AS campaign_name FROM source_code_raw"

MAIL_DATE_FEATURES = with_clean(f"""
SELECT s.client, s.SourceCode AS source_code, {MAIL_DATE_SQL} AS mail_date_original,
       {_fy(MAIL_DATE_SQL, FIRST_MONTH_SQL.replace('client', 's.client'))} AS fy,
       CAST(date_diff('day', CAST({MAIL_DATE_SQL} AS DATE), CAST(r.latest AS DATE)) AS INTEGER) AS days_to_latest_gift
FROM source_code_raw s
LEFT JOIN (SELECT client, max(gift_date) AS latest FROM clean_gifts GROUP BY client) r ON r.client = s.client
""")

CAMPAIGN_LABEL = f"""
SELECT client, source_code,
       CASE WHEN fy IS NOT NULL THEN base2 || '-MD_FY' || CAST(fy AS VARCHAR) ELSE base2 END AS client_campaign
FROM (
  SELECT client, source_code, fy,
         CASE WHEN base = upper(client) THEN base || '-' || source_code ELSE base END AS base2
  FROM (
    SELECT client, SourceCode AS source_code, {_fy(MAIL_DATE_SQL)} AS fy,
           regexp_replace(upper(client) || '-' || coalesce(CampaignCode, '')
                          || CASE WHEN ({_DEFAULT_NAME}) IS NOT NULL THEN '-' || ({_DEFAULT_NAME}) ELSE '' END,
                          '-$', '') AS base
    FROM source_code_raw))
"""

CURATED_KEY = """
SELECT DISTINCT client, SourceCode AS source_code, upper(client) || '_sc_' || coalesce(SourceCode, '') AS sc_key_curated
FROM source_code_raw
"""

TAG_ORIGIN = """
SELECT client, SourceCode AS source_code,
       CASE WHEN starts_with(SourceCode, 'BUDGET_SC') THEN 'budget_missing_sc' ELSE 'load_source_codes' END AS source
FROM source_code_raw
"""

LIST_SLOT_CODE = """
SELECT client, SourceCode AS source_code,
       CASE WHEN ends_with(CampaignCode, 'A') THEN substr(SourceCode, 1, 11) || '___' || substr(SourceCode, 12)
            ELSE SourceCode || '___' END AS slot_code
FROM source_code_raw
"""

LANDING_PACKAGE = """
SELECT client, SourceCode AS raw_source_code, upper(SourceCode) AS source_code,
       CASE WHEN substr(upper(SourceCode), 8, 4) = 'LAND' THEN 'LAND' ELSE PackageCode END AS package_code
FROM source_code_raw
"""

REPORT_CHANNEL = """
SELECT DISTINCT client, CampaignCode AS campaign_code,
  CASE WHEN starts_with(CampaignCode, 'DM') AND right(CampaignCode, 1) IN ('R', 'E') THEN 'Renewal'
       WHEN starts_with(CampaignCode, 'DM') AND right(CampaignCode, 1) = 'L' THEN 'Lapsed'
       WHEN starts_with(CampaignCode, 'DM') AND right(CampaignCode, 1) = 'A' THEN 'ACQ'
       WHEN starts_with(CampaignCode, 'SO') AND right(CampaignCode, 1) IN ('S', 'R', 'W') THEN 'Leadership'
       WHEN starts_with(CampaignCode, 'CR') AND right(CampaignCode, 1) IN ('T', 'F') THEN 'CAT/Aflac'
       WHEN starts_with(CampaignCode, 'CRD') THEN 'CAT/Aflac' END AS report_channel
FROM source_code_raw WHERE CampaignCode IS NOT NULL
"""

FILL_PROCESSED_AT = f"""
SELECT s.client, s.SourceCode AS source_code, s.Quantity AS quantity,
       coalesce(s.data_processed_at, m.latest, {RUN_TS}) AS data_processed_at,
       date_trunc('second', coalesce(s.data_processed_at, m.latest, {RUN_TS})) AS data_processed_at_og_sc
FROM source_code_raw s
LEFT JOIN (SELECT client, max(data_processed_at) AS latest FROM source_code_raw GROUP BY client) m
  ON m.client = s.client
"""

SOURCE_CODE_KEY = """
SELECT client, source_code,
       CAST(dense_rank() OVER (PARTITION BY client ORDER BY CAST(source_code AS BLOB)) - 1 AS INTEGER) AS source_code_key
FROM (SELECT DISTINCT client, SourceCode AS source_code FROM source_code_raw)
"""

BACKFILL_CAMPAIGN_GROUP = """
SELECT client, campaign_code, campaign_group, listed_rows FROM (
  SELECT client, campaign_code, campaign_group, n AS listed_rows,
         row_number() OVER (PARTITION BY client, campaign_code ORDER BY n DESC, campaign_group) AS rn
  FROM (SELECT client, CampaignCode AS campaign_code, CampaignGroup AS campaign_group, count(*) AS n
        FROM source_code_raw
        WHERE CampaignCode IS NOT NULL AND CampaignGroup IS NOT NULL
          AND CampaignGroup NOT IN ('', ' ', 'NONE', 'None')
        GROUP BY ALL))
WHERE rn = 1
"""

_PH_BODY = f"""
SELECT client, 'UNSOURCED-FY' || y AS source_code, 'UNSOURCED-FY' || y AS campaign_code,
       'Unsourced FY' || y AS campaign_name, upper(client) || '-UNSOURCED-FY' || y AS client_campaign,
       TRY_CAST(y AS INTEGER) AS fy,
       CASE WHEN y <> 'XXXX' THEN make_timestamp(CAST(y AS BIGINT), {FIRST_MONTH_SQL}, 1, 0, 0, 0) END AS mail_date,
       upper(client) || '_unsourced_FY' || y AS sc_key_curated
FROM (
  SELECT client, CAST(unnest(range(year(min(gift_date)) - 1, year(max(gift_date)) + 1)) AS VARCHAR) AS y
  FROM clean_gifts GROUP BY client
  UNION ALL
  SELECT DISTINCT client, 'XXXX' FROM clean_gifts)
"""

UNSOURCED_PLACEHOLDERS = with_clean(_PH_BODY)

_UNMATCHED = """
SELECT g.* FROM clean_gifts g
WHERE g.source_code IS NULL OR NOT EXISTS (
  SELECT 1 FROM source_code_raw s WHERE s.client = g.client AND s.SourceCode = g.source_code)
"""

UNMATCHED_CODES = with_clean(f"SELECT gift_bronze_sk, client, source_code, campaign_name, gift_fy FROM ({_UNMATCHED})")

ESTIMATE_MAIL_DATE = with_clean(f"""
SELECT client, code_or_name, gift_fy, min(gift_date) AS est_mail_date,
       {_fy('min(gift_date)')} AS est_fy, count(*) AS gifts
FROM (SELECT client, gift_date,
             CASE WHEN coalesce(source_code, campaign_name) IS NOT NULL AND gift_fy IS NOT NULL
                  THEN coalesce(source_code, campaign_name) END AS code_or_name,
             CASE WHEN coalesce(source_code, campaign_name) IS NOT NULL AND gift_fy IS NOT NULL
                  THEN gift_fy END AS gift_fy
      FROM ({_UNMATCHED}))
GROUP BY client, code_or_name, gift_fy
""")

INFERRED_CAMPAIGN_LABEL = with_clean(f"""
SELECT client, source_code, campaign_code, campaign_name, gift_fy,
       CASE WHEN campaign_code IS NOT NULL AND campaign_name IS NOT NULL
                 THEN upper(client) || '-' || campaign_code || '-' || campaign_name
            WHEN campaign_code IS NOT NULL THEN upper(client) || '-' || campaign_code
            WHEN campaign_name IS NOT NULL THEN upper(client) || '-CN ' || campaign_name
            WHEN source_code IS NOT NULL THEN upper(client) || '-' || source_code
            ELSE upper(client) END
       || CASE WHEN gift_fy IS NOT NULL THEN '-MD_FY' || CAST(gift_fy AS VARCHAR) ELSE '' END AS client_campaign
FROM (SELECT DISTINCT client, source_code, campaign_code, campaign_name, gift_fy FROM ({_UNMATCHED}))
""")

JOIN_GIFTS_TO_CODES = with_clean("""
, g AS (SELECT *, CASE WHEN length(replace(source_code, 'nan', '')) < 14
                       THEN rpad(replace(source_code, 'nan', ''), 14, 'X')
                       ELSE replace(source_code, 'nan', '') END AS gift_code FROM clean_gifts),
l AS (SELECT client, upper(SourceCode) AS code, sum(Quantity) AS q, count(DISTINCT CampaignCode) AS nc,
             min(CampaignCode) AS cc FROM source_code_raw GROUP BY ALL)
SELECT g.gift_bronze_sk, g.client, g.gift_code, l.code IS NOT NULL AS listed, CAST(l.q AS BIGINT) AS listed_quantity,
       CASE WHEN l.nc = 1 THEN l.cc ELSE g.campaign_code END AS campaign_code
FROM g LEFT JOIN l ON l.client = g.client AND l.code = g.gift_code
""".replace("\n, g AS", ", g AS", 1))

MATCH_CURATED_KEY = with_clean(f"""
, ph AS ({_PH_BODY}),
dim AS (
  SELECT client, coalesce(trim(upper(SourceCode)), '') AS c, coalesce(trim({_DEFAULT_NAME}), '') AS n,
         coalesce(trim(CampaignCode), '') AS p, upper(client) || '_sc_' || coalesce(upper(SourceCode), '') AS k
  FROM source_code_raw
  UNION ALL
  SELECT client, coalesce(trim(source_code), ''), coalesce(trim(campaign_name), ''), coalesce(trim(campaign_code), ''),
         sc_key_curated FROM ph),
t1 AS (SELECT client, c, n, p, min(k) AS k FROM dim GROUP BY ALL),
t2 AS (SELECT client, c, n, min(k) AS k FROM dim GROUP BY ALL),
t3 AS (SELECT client, c, min(k) AS k FROM dim GROUP BY ALL),
t4 AS (SELECT client, fy, min(sc_key_curated) AS k FROM ph WHERE fy IS NOT NULL GROUP BY ALL),
g AS (SELECT gift_bronze_sk, client, gift_fy, coalesce(trim(source_code), '') AS c,
             coalesce(trim(campaign_name), '') AS n, coalesce(trim(campaign_code), '') AS p FROM clean_gifts)
SELECT g.gift_bronze_sk, g.client, coalesce(t1.k, t2.k, t3.k, t4.k) AS sc_key_curated,
       CAST(CASE WHEN t1.k IS NOT NULL THEN 1 WHEN t2.k IS NOT NULL THEN 2 WHEN t3.k IS NOT NULL THEN 3
                 WHEN t4.k IS NOT NULL THEN 4 END AS INTEGER) AS match_tier
FROM g
LEFT JOIN t1 ON t1.client = g.client AND t1.c = g.c AND t1.n = g.n AND t1.p = g.p
LEFT JOIN t2 ON t2.client = g.client AND t2.c = g.c AND t2.n = g.n
LEFT JOIN t3 ON t3.client = g.client AND t3.c = g.c
LEFT JOIN t4 ON t4.client = g.client AND t4.fy = g.gift_fy
""".replace("\n, ph AS", ", ph AS", 1))

BUILD_GIFT_TABLE = with_clean(f"""
, tracked AS (SELECT DISTINCT client, CampaignCode FROM source_code_raw WHERE CampaignCode IS NOT NULL)
SELECT g.gift_bronze_sk, g.client, g.gift_id, g.donor_id, g.gift_date, g.gift_amount, g.source_code,
       g.campaign_code, g.gift_fy,
       CAST(row_number() OVER (PARTITION BY g.client, g.donor_id
                               ORDER BY g.gift_date, g.gift_amount DESC, g.gift_id, g.gift_bronze_sk) AS INTEGER)
         AS gift_number,
       t.CampaignCode IS NOT NULL AS tracked_campaign, {RUN_TS} AS ingest_ts
FROM clean_gifts g LEFT JOIN tracked t ON t.client = g.client AND t.CampaignCode = g.campaign_code
""".replace("\n, tracked AS", ", tracked AS", 1))

def _num(col: str, kind: str = "DOUBLE") -> str:
    return f"TRY_CAST(trim({col}) AS {kind})"


def _whole(col: str) -> str:
    return f"CASE WHEN regexp_matches(trim({col}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({col}) AS BIGINT) END"


BUILD_BUDGET_TABLE = f"""
SELECT trim(Client) AS client, trim(Budg_Type) AS budg_type, {_whole('Budg_FY')} AS budg_fy,
       {_whole('Budg_FYQtr')} AS budg_fy_qtr, {_whole('Budg_FYMonth')} AS budg_fy_month,
       trim(Budg_CampaignCode) AS budg_campaign_code, trim(Budg_CampaignName) AS budg_campaign_name,
       trim(Budg_CampaignGroup) AS budg_campaign_group, trim(Budg_Channel) AS budg_channel,
       trim(Budg_Program) AS budg_program, Budg_MailDate AS budg_mail_date,
       {_num('Budg_Quantity')} AS budg_quantity, {_num('Budg_Gifts')} AS budg_gifts,
       {_num('Budg_Revenue')} AS budg_revenue, {_num('Budg_Cost')} AS budg_cost,
       {_num('Budg_YE_Gifts')} AS budg_ye_gifts, {_num('Budg_YE_Revenue')} AS budg_ye_revenue,
       trim(Budg_Client_CampCode) AS budg_client_campcode,
       coalesce(Data_Processed_At, {RUN_TS}) AS data_processed_at, {RUN_TS} AS ingest_ts, {RUN_TS} AS update_ts
FROM budget_raw
"""

PASSTHROUGH_RESPONSE_CURVE = f"""
SELECT Client AS client, CampaignCode AS campaign_code, WeekNumber AS week_number,
       CumResponsePct AS cum_response_pct, CumRevenuePct AS cum_revenue_pct, {RUN_TS} AS ingest_ts,
       {RUN_TS} AS update_ts
FROM response_curve
"""


def _clean_over(where: str) -> str:
    """Cleaned gifts over the raw records matching ``where``."""
    return CLEAN_GIFTS_BODY.replace("FROM gift_raw) r", f"FROM gift_raw WHERE {where}) r")


_DEAD = f"SELECT DISTINCT effective_pk FROM delete_lookup WHERE table_name = 'gift' AND delete_ts > {MARK_TS}"
_STORED = _clean_over(f"_update_ts <= {MARK_TS}")
_STAGED = f"SELECT * FROM clean_gifts WHERE gift_bronze_sk NOT IN ({_DEAD})"

UPSERT_GIFTS = with_clean("""
SELECT gift_bronze_sk, client, gift_id, donor_id, gift_date, gift_amount, source_code, campaign_code, update_ts,
       gift_fy FROM clean_gifts
""")

APPLY_GIFT_DELETES = with_clean(f"""
SELECT gift_bronze_sk, client, gift_id, donor_id, gift_date, gift_amount FROM ({_STAGED})
""")

DONORS_OF_DELETED_GIFTS = with_clean(f"""
SELECT DISTINCT client, donor_id FROM clean_gifts WHERE gift_bronze_sk IN ({_DEAD})
""")

IMPACTED_DONOR_HISTORY = with_clean(f"""
, old AS ({_STORED}),
new AS ({_STAGED}),
late AS (SELECT DISTINCT client, {KEY_SQL} AS gift_id FROM gift_raw
         WHERE _update_ts IS NULL OR _update_ts > {MARK_TS}),
touched AS (
  SELECT client, donor_id FROM new WHERE update_ts IS NULL OR update_ts > {MARK_TS}
  UNION SELECT o.client, o.donor_id FROM old o JOIN late l ON l.client = o.client AND l.gift_id = o.gift_id
  UNION SELECT DISTINCT client, donor_id FROM clean_gifts WHERE gift_bronze_sk IN ({_DEAD}))
SELECT n.gift_bronze_sk, n.client, n.gift_id, n.donor_id, n.gift_date, n.gift_amount, n.state, n.zip_code
FROM new n WHERE EXISTS (SELECT 1 FROM touched t WHERE t.client = n.client AND t.donor_id = n.donor_id)
""".replace("\n, old AS", ", old AS", 1))

DROP_ORPHAN_DONORS = with_clean(f"""
, stored AS (SELECT DISTINCT client, donor_id FROM ({_STORED})),
remaining AS ({_STAGED})
SELECT s.client, s.donor_id FROM stored s
WHERE EXISTS (SELECT 1 FROM remaining r WHERE r.client = s.client AND r.donor_id = s.donor_id)
""".replace("\n, stored AS", ", stored AS", 1))

NEXT_WATERMARK = """
SELECT g.client, 'gift' AS table_name, 'staged' AS stage, max(g._update_ts) AS update_mark,
       (SELECT max(delete_ts) FROM delete_lookup WHERE table_name = 'gift') AS delete_mark
FROM gift_raw g GROUP BY g.client
"""

PUBLISH_INCREMENTAL = with_clean(f"""
, cur AS ({_STORED}),
stg AS ({_STAGED}),
newer AS (SELECT * FROM stg WHERE update_ts IS NULL OR update_ts > {MARK_TS})
SELECT gift_bronze_sk, client, gift_id, donor_id, gift_date, gift_amount, update_ts FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM newer n WHERE n.client = c.client AND n.gift_id = c.gift_id)
UNION ALL
SELECT gift_bronze_sk, client, gift_id, donor_id, gift_date, gift_amount, update_ts FROM newer
""".replace("\n, cur AS", ", cur AS", 1))

SYNC_DELETES = with_clean(f"""
, cur AS ({_STORED}),
stg AS ({_STAGED})
SELECT gift_bronze_sk, client, gift_id, donor_id, gift_amount FROM cur
WHERE gift_bronze_sk IN (SELECT gift_bronze_sk FROM stg)
""".replace("\n, cur AS", ", cur AS", 1))

MAX_GIFT_DATES = with_clean(f"""
SELECT a.client, a.trx_parquet, b.curated FROM
  (SELECT client, max(gift_date) AS trx_parquet FROM clean_gifts GROUP BY client) a
  LEFT JOIN (SELECT client, max(gift_date) AS curated FROM ({_STAGED}) GROUP BY client) b ON b.client = a.client
""")


def _check_sql(body: str, dataset: str, check: str, level: str, failed: str) -> str:
    return (f"SELECT client, '{dataset}' AS dataset, '{check}' AS \"check\", '{level}' AS level, "
            f"{failed} AS failed, CAST(observed AS BIGINT) AS observed FROM ({body})")


_CLIENTS = "SELECT client FROM source_code_raw UNION SELECT client FROM clean_gifts"

QA_CODES_POPULATED = with_clean(f", ph AS ({_PH_BODY})\n" + _check_sql(f"""
  SELECT c.client, coalesce(n.observed, 0) AS observed FROM ({_CLIENTS}) c LEFT JOIN (
    SELECT client, count(DISTINCT code) AS observed FROM (
      SELECT client, SourceCode AS code FROM source_code_raw UNION ALL SELECT client, source_code FROM ph)
    WHERE length(trim(code)) > 0 GROUP BY client) n ON n.client = c.client""",
    "source_code", "codes_populated", "error", "observed = 0"))

QA_PLACEHOLDERS = with_clean(f", ph AS ({_PH_BODY})\n" + _check_sql(f"""
  SELECT c.client, coalesce(n.observed, 0) AS observed FROM ({_CLIENTS}) c LEFT JOIN (
    SELECT client, count(DISTINCT source_code) AS observed FROM ph GROUP BY client) n ON n.client = c.client""",
    "source_code", "placeholders", "error", "observed = 0"))

QA_VOLUME = with_clean(_check_sql("SELECT client, count(*) AS observed FROM clean_gifts GROUP BY client",
                                  "transactions", "volume", "warning", "false"))

QA_IDS_PRESENT = f"""
SELECT client, "check", 'transactions' AS dataset, 'warning' AS level, observed > 0 AS failed, observed FROM (
  SELECT client, 'missing_donor_id' AS "check",
         CAST(count(*) FILTER (WHERE DonorID IS NULL OR DonorID IN ('nan', 'None', '')) AS BIGINT) AS observed
  FROM gift_raw GROUP BY client
  UNION ALL
  SELECT client, 'missing_gift_id', CAST(count(*) FILTER (WHERE ({GID_SQL}) IS NULL) AS BIGINT)
  FROM gift_raw GROUP BY client)
"""

QA_GIFT_CODES = with_clean(_check_sql(
    "SELECT client, count(DISTINCT source_code) AS observed FROM clean_gifts GROUP BY client",
    "gift", "gift_codes", "warning", "observed = 0"))

QA_RECONCILE_AMOUNTS = with_clean("""
, r AS (SELECT client, sum(CAST(GiftAmount AS DECIMAL(38, 10))) AS raw, min(GiftDate) AS lo, max(GiftDate) AS hi FROM gift_raw
        WHERE GiftAmount > 0 AND GiftDate IS NOT NULL GROUP BY client),
t AS (SELECT r.client, CAST(round_even(r.raw, 0) AS BIGINT) AS raw_total,
             CAST(round_even(coalesce((SELECT sum(CAST(g.gift_amount AS DECIMAL(38, 10))) FROM clean_gifts g WHERE g.client = r.client
                                        AND g.gift_date BETWEEN r.lo AND r.hi), 0), 0) AS BIGINT) AS gift_total
      FROM r)
SELECT client, 'gift' AS dataset, 'reconcile_amounts' AS "check", 'warning' AS level,
       raw_total > gift_total AS failed, raw_total, gift_total FROM t
""".replace("\n, r AS", ", r AS", 1))

QA_DONOR_MISSING = with_clean(_check_sql(
    "SELECT client, count(*) FILTER (WHERE donor_id IS NULL) AS observed FROM "
    "(SELECT DISTINCT client, donor_id FROM clean_gifts) GROUP BY client",
    "donor", "donor_missing", "warning", "observed > 0"))

QA_DONOR_DUPLICATES = with_clean(_check_sql(
    "SELECT client, count(*) - count(DISTINCT donor_id) AS observed FROM "
    "(SELECT DISTINCT client, donor_id, state, zip_code FROM clean_gifts) GROUP BY client",
    "donor", "donor_duplicates", "error", "observed > 0"))

QA_DONOR_COUNT = with_clean("""
SELECT client, 'donor' AS dataset, 'donor_count' AS "check", 'error' AS level, false AS failed,
       count(DISTINCT donor_id) AS trx_donors, count(DISTINCT donor_id) AS donor_rows
FROM clean_gifts GROUP BY client
""")

QA_SENTINEL_PROFILE = """
SELECT column_name, CAST(na_values AS BIGINT) AS na_values FROM (
  UNPIVOT (SELECT """ + ", ".join(
    f"count(*) FILTER (WHERE {c} = '<NA>') AS {c}"
    for c in ("client", "GiftID", "Gift_ID", "DonorID", "SourceCode", "CampaignCode", "CampaignName",
              "PackageID", "ListCode", "State", "ZipCode", "PaymentMethod")) + """ FROM gift_raw)
  ON COLUMNS(*) INTO NAME column_name VALUE na_values)
"""

CAMPAIGN_RESULTS = with_clean("""
SELECT g.client, g.campaign_code, g.gifts, g.donors, g.revenue, g.revenue / g.gifts AS average_gift,
       g.first_gift_date, g.last_gift_date, CAST(m.mailed AS BIGINT) AS mailed,
       CASE WHEN m.mailed IS NOT NULL AND m.mailed <> 0 THEN g.gifts / m.mailed END AS response_rate
FROM (SELECT client, campaign_code, count(*) AS gifts, count(DISTINCT donor_id) AS donors, CAST(sum(CAST(gift_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue,
             min(gift_date) AS first_gift_date, max(gift_date) AS last_gift_date
      FROM clean_gifts WHERE campaign_code IS NOT NULL GROUP BY ALL) g
LEFT JOIN (SELECT client, CampaignCode, sum(Quantity) AS mailed FROM source_code_raw
           WHERE CampaignCode IS NOT NULL GROUP BY ALL) m
  ON m.client = g.client AND m.CampaignCode = g.campaign_code
""")

BUDGET_VS_ACTUAL = with_clean(f"""
, b AS (SELECT client, budg_campaign_code AS campaign_code, CAST(sum(CAST(budg_revenue AS DECIMAL(38, 10))) AS DOUBLE) AS budget_revenue,
               CAST(sum(CAST(budg_gifts AS DECIMAL(38, 10))) AS DOUBLE) AS budget_gifts
        FROM ({BUILD_BUDGET_TABLE}) WHERE budg_type = 'Budget' AND budg_campaign_code IS NOT NULL GROUP BY ALL),
a AS (SELECT client, campaign_code, CAST(sum(CAST(gift_amount AS DECIMAL(38, 10))) AS DOUBLE) AS rev, count(*) AS n FROM clean_gifts
      WHERE campaign_code IS NOT NULL GROUP BY ALL)
SELECT b.client, b.campaign_code, b.budget_revenue, b.budget_gifts, coalesce(a.rev, 0.0) AS actual_revenue,
       CAST(coalesce(a.n, 0) AS BIGINT) AS actual_gifts, coalesce(a.rev, 0.0) - b.budget_revenue AS revenue_variance
FROM b LEFT JOIN a ON a.client = b.client AND a.campaign_code = b.campaign_code
""".replace("\n, b AS", ", b AS", 1))

CAMPAIGN_RESPONSE_ACTUALS = with_clean(f"""
, md AS (SELECT client, CampaignCode AS campaign_code, min({MAIL_DATE_SQL}) AS mail_date FROM source_code_raw
         WHERE CampaignCode IS NOT NULL GROUP BY ALL),
pts AS (SELECT r.Client AS client, r.CampaignCode AS campaign_code, r.WeekNumber AS week_number,
               m.mail_date, r.CumResponsePct AS expected_cum_pct
        FROM response_curve r LEFT JOIN md m ON m.client = r.Client AND m.campaign_code = r.CampaignCode)
SELECT p.client, p.campaign_code, p.week_number, p.mail_date, p.expected_cum_pct,
  CASE WHEN p.mail_date IS NOT NULL AND (SELECT count(*) FROM clean_gifts g WHERE g.client = p.client
        AND g.campaign_code = p.campaign_code AND g.gift_date >= p.mail_date) > 0 THEN
    100.0 * (SELECT count(*) FROM clean_gifts g WHERE g.client = p.client AND g.campaign_code = p.campaign_code
             AND g.gift_date >= p.mail_date AND g.gift_date < p.mail_date + to_days(7 * p.week_number))
    / (SELECT count(*) FROM clean_gifts g WHERE g.client = p.client AND g.campaign_code = p.campaign_code
       AND g.gift_date >= p.mail_date) END AS actual_cum_pct
FROM pts p
""".replace("\n, md AS", ", md AS", 1))

DONOR_RETENTION_BY_FY = with_clean("""
, d AS (SELECT DISTINCT client, donor_id, gift_fy FROM clean_gifts WHERE gift_fy IS NOT NULL),
f AS (SELECT client, donor_id, min(gift_fy) AS first_fy FROM d GROUP BY ALL),
per AS (SELECT d.client, d.gift_fy, count(*) AS donors,
               count(*) FILTER (WHERE f.first_fy = d.gift_fy) AS new_donors,
               count(*) FILTER (WHERE EXISTS (SELECT 1 FROM d p WHERE p.client = d.client
                                              AND p.donor_id = d.donor_id AND p.gift_fy = d.gift_fy - 1)) AS retained
        FROM d JOIN f ON f.client = d.client AND f.donor_id = d.donor_id GROUP BY ALL)
SELECT a.client, CAST(a.gift_fy AS INTEGER) AS gift_fy, a.donors, a.new_donors, a.retained,
       CASE WHEN coalesce(b.donors, 0) > 0 THEN a.retained / b.donors END AS retention_rate
FROM per a LEFT JOIN per b ON b.client = a.client AND b.gift_fy = a.gift_fy - 1
""".replace("\n, d AS", ", d AS", 1))

BUILD_DONOR_TABLE = DONOR_TABLE

CAMPAIGN_COST_PER_DOLLAR = with_clean("""
, c AS (SELECT client, CampaignCode AS campaign_code,
               CAST(sum(CAST(Quantity * (coalesce(PackageCPP, 0) + coalesce(ListCPP, 0)) AS DECIMAL(38, 10)))
                    AS DOUBLE) AS cost
        FROM source_code_raw WHERE CampaignCode IS NOT NULL GROUP BY ALL),
r AS (SELECT client, campaign_code, CAST(sum(CAST(gift_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue, count(*) AS gifts FROM clean_gifts
      WHERE campaign_code IS NOT NULL GROUP BY ALL)
SELECT c.client, c.campaign_code, c.cost, coalesce(r.revenue, 0.0) AS revenue,
       CAST(coalesce(r.gifts, 0) AS BIGINT) AS gifts, coalesce(r.revenue, 0.0) - c.cost AS net_revenue,
       CASE WHEN coalesce(r.revenue, 0.0) > 0 THEN c.cost / r.revenue END AS cost_per_dollar
FROM c LEFT JOIN r ON r.client = c.client AND r.campaign_code = c.campaign_code
""".replace("\n, c AS", ", c AS", 1))

_LIST = "CASE WHEN regexp_replace({0}, '\\.0+$', '') NOT IN ('nan', 'None', '') THEN regexp_replace({0}, '\\.0+$', '') END AS list_code"
ACQUISITION_LIST_RESULTS = with_clean(f""", g AS (
SELECT client, donor_id, gift_amount::DECIMAL(38, 10) AS amount, {_LIST.format('list_code')},
       row_number() OVER (PARTITION BY client, donor_id ORDER BY gift_date, gift_amount DESC, gift_id) AS nth FROM clean_gifts),
p AS (SELECT client, {_LIST.format('ListCode')}, Quantity AS n,
             (Quantity * (coalesce(PackageCPP, 0) + coalesce(ListCPP, 0)))::DECIMAL(38, 10) AS cost FROM source_code_raw),
lists AS (SELECT client, list_code FROM p WHERE list_code IS NOT NULL UNION SELECT client, list_code FROM g WHERE list_code IS NOT NULL),
m AS (SELECT client, list_code, sum(n)::BIGINT AS mailed, sum(cost)::DOUBLE AS cost FROM p GROUP BY ALL),
t AS (SELECT client, list_code, count(*) AS gifts, sum(amount)::DOUBLE AS revenue FROM g GROUP BY ALL),
d AS (SELECT f.client, f.list_code, count(DISTINCT f.donor_id) AS new_donors, sum(g.amount)::DOUBLE AS donor_revenue
      FROM g f JOIN g USING (client, donor_id) WHERE f.nth = 1 GROUP BY ALL)
SELECT client, list_code, mailed, cost, coalesce(gifts, 0) AS gifts, coalesce(revenue, 0.0) AS revenue,
       coalesce(new_donors, 0) AS new_donors, coalesce(donor_revenue, 0.0) AS donor_revenue,
       CASE WHEN new_donors > 0 THEN cost / new_donors END AS cost_per_new_donor
FROM lists LEFT JOIN m USING (client, list_code) LEFT JOIN t USING (client, list_code) LEFT JOIN d USING (client, list_code)
""")

_YEARS = """, y AS (SELECT client, donor_id, gift_fy, sum(CAST(gift_amount AS DECIMAL(38, 10))) AS total
         FROM clean_gifts WHERE gift_fy IS NOT NULL GROUP BY ALL)"""

DONOR_GIVING_CHANGE_BY_FY = with_clean(_YEARS + """
SELECT a.client, CAST(a.gift_fy AS INTEGER) AS gift_fy, count(*) AS donors,
       count(*) FILTER (WHERE a.total > p.total) AS upgraded,
       count(*) FILTER (WHERE a.total < p.total) AS downgraded,
       count(*) FILTER (WHERE a.total = p.total) AS unchanged,
       count(*) FILTER (WHERE p.total IS NULL) AS new_or_returning
FROM y a LEFT JOIN y p ON p.client = a.client AND p.donor_id = a.donor_id AND p.gift_fy = a.gift_fy - 1
GROUP BY ALL
""")

LAPSED_DONORS_BY_FY = with_clean(_YEARS + """
, f AS (SELECT DISTINCT client, gift_fy FROM y)
SELECT f.client, CAST(f.gift_fy AS INTEGER) AS gift_fy,
       (SELECT count(*) FROM y p WHERE p.client = f.client AND p.gift_fy = f.gift_fy - 1
          AND NOT EXISTS (SELECT 1 FROM y c WHERE c.client = p.client AND c.donor_id = p.donor_id
                          AND c.gift_fy = f.gift_fy)) AS lapsed_donors,
       coalesce((SELECT CAST(sum(p.total) AS DOUBLE) FROM y p WHERE p.client = f.client
                   AND p.gift_fy = f.gift_fy - 1
                   AND NOT EXISTS (SELECT 1 FROM y c WHERE c.client = p.client AND c.donor_id = p.donor_id
                                   AND c.gift_fy = f.gift_fy)), 0.0) AS lapsed_prior_revenue
FROM f
""")

DONOR_COHORT_REVENUE = with_clean(_YEARS + """
, c AS (SELECT client, donor_id, min(gift_fy) AS cohort_fy FROM y GROUP BY ALL)
SELECT y.client, CAST(c.cohort_fy AS INTEGER) AS cohort_fy, CAST(y.gift_fy AS INTEGER) AS gift_fy,
       count(*) AS donors, CAST(sum(y.total) AS DOUBLE) AS revenue
FROM y JOIN c ON c.client = y.client AND c.donor_id = y.donor_id
GROUP BY ALL
""")

# Gift-level bands of the example tenant rules: every tenant uses the same bands.
CAMPAIGN_GIFT_LEVEL_MIX = with_clean("""
SELECT client, campaign_code,
       CASE WHEN gift_amount >= 10000 THEN '10000+' WHEN gift_amount >= 1000 THEN '1000-9999'
            WHEN gift_amount >= 100 THEN '100-999' WHEN gift_amount >= 25 THEN '25-99' ELSE 'Under 25' END
         AS gift_level,
       count(*) AS gifts, CAST(sum(CAST(gift_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
FROM clean_gifts WHERE campaign_code IS NOT NULL
GROUP BY ALL
""")

SOURCE_CODE_RESULTS = with_clean("""
, m AS (SELECT client, upper(SourceCode) AS source_code, sum(Quantity) AS mailed FROM source_code_raw
        WHERE SourceCode IS NOT NULL GROUP BY ALL),
g AS (SELECT client,
             CASE WHEN length(replace(source_code, 'nan', '')) < 14 THEN rpad(replace(source_code, 'nan', ''), 14, 'X')
                  ELSE replace(source_code, 'nan', '') END AS source_code,
             count(*) AS gifts, count(DISTINCT donor_id) AS donors,
             CAST(sum(CAST(gift_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
      FROM clean_gifts WHERE source_code IS NOT NULL GROUP BY ALL)
SELECT m.client, m.source_code, CAST(m.mailed AS BIGINT) AS mailed, CAST(coalesce(g.gifts, 0) AS BIGINT) AS gifts,
       CAST(coalesce(g.donors, 0) AS BIGINT) AS donors, coalesce(g.revenue, 0.0) AS revenue,
       CASE WHEN m.mailed IS NOT NULL AND m.mailed <> 0 THEN coalesce(g.gifts, 0) / m.mailed END AS response_rate
FROM m LEFT JOIN g ON g.client = m.client AND g.source_code = m.source_code
""".replace("\n, m AS", ", m AS", 1))


_RECORDS = f"""
SELECT gift_bronze_sk, client, _update_ts AS ts, GiftDate AS gift_date, GiftAmount AS gift_amount,
       NULLIF(regexp_replace({_nz('DonorID')}, '\\.0$', ''), '') AS donor_id,
       CASE WHEN gid IS NULL OR gid IN ('nan', 'None', '') THEN '_' || CAST(gift_bronze_sk AS VARCHAR) ELSE gid END AS gift_id
FROM (SELECT *, CASE WHEN GiftID IS NULL OR GiftID IN ('nan', 'None') THEN Gift_ID ELSE GiftID END AS gid FROM gift_raw) r
"""

GIFT_RECORD_OUTCOMES = f"""
SELECT gift_bronze_sk, client, winner_sk,
  CASE WHEN winner_sk <> gift_bronze_sk THEN 'superseded' WHEN donor_id IS NULL THEN 'no donor'
       WHEN gift_amount IS NULL OR gift_amount = 0 THEN 'no amount'
       WHEN gift_date IS NULL OR CAST(gift_date AS DATE) = DATE '1970-01-01' THEN 'no date'
       WHEN gift_bronze_sk IN (SELECT effective_pk FROM delete_lookup WHERE table_name = 'gift') THEN 'deleted'
       ELSE 'kept' END AS outcome
FROM (SELECT *, first_value(gift_bronze_sk) OVER (PARTITION BY client, gift_id ORDER BY ts DESC NULLS LAST, gift_bronze_sk DESC) AS winner_sk
      FROM ({_RECORDS}) r) w
"""

DONOR_ADDRESS_HISTORY = with_clean("""
, known AS (
  SELECT client, donor_id, gift_date, upper(trim(state)) AS state,
         CASE WHEN length(z) < 5 THEN lpad(z, 5, '0') ELSE z END AS zip5,
         row_number() OVER (PARTITION BY client, donor_id ORDER BY gift_date, gift_amount DESC, gift_id) AS n
  FROM (SELECT *, trim(split_part(trim(zip_code), '-', 1)) AS z FROM clean_gifts WHERE state IS NOT NULL AND zip_code IS NOT NULL) k),
runs AS (
  SELECT *, CAST(sum(new) OVER (PARTITION BY client, donor_id ORDER BY n) AS INTEGER) AS period
  FROM (SELECT *, CASE WHEN (state, zip5) = lag((state, zip5)) OVER (PARTITION BY client, donor_id ORDER BY n) THEN 0 ELSE 1 END AS new
        FROM known) r),
spans AS (
  SELECT client, donor_id, period, any_value(state) AS state, any_value(zip5) AS zip5, CAST(min(gift_date) AS DATE) AS valid_from, count(*) AS gifts
  FROM runs GROUP BY ALL)
SELECT client, donor_id, period, state, zip5, valid_from, lead(valid_from) OVER o AS valid_to, lead(period) OVER o IS NULL AS is_current, gifts
FROM spans WINDOW o AS (PARTITION BY client, donor_id ORDER BY period)
""".replace("\n, known AS", ", known AS", 1))

# The books of every month's closing are worked out anew from the records loaded before it.
MONTHLY_REVENUE_RESTATED = f"""
WITH records AS ({_RECORDS}),
months AS (SELECT DISTINCT CAST(date_trunc('month', gift_date) AS DATE) AS month FROM records WHERE gift_date IS NOT NULL),
closings AS (SELECT month, CAST(month + INTERVAL 2 MONTH AS TIMESTAMPTZ) AS t FROM months UNION ALL SELECT month, NULL FROM months),
books AS (
  SELECT c.month, c.t, r.*, row_number() OVER (PARTITION BY c.month, c.t, client, gift_id ORDER BY ts DESC NULLS LAST, gift_bronze_sk DESC) AS n
  FROM closings c JOIN records r ON c.t IS NULL OR r.ts IS NULL OR r.ts < c.t),
counted AS (
  SELECT client, month, t IS NULL AS now, count(*) AS gifts, sum(CAST(gift_amount AS DECIMAL(38, 10))) AS revenue FROM books b
  WHERE n = 1 AND donor_id IS NOT NULL AND gift_amount <> 0 AND CAST(gift_date AS DATE) <> DATE '1970-01-01'
    AND CAST(date_trunc('month', gift_date) AS DATE) = month
    AND NOT EXISTS (SELECT 1 FROM delete_lookup d WHERE d.table_name = 'gift' AND d.effective_pk = b.gift_bronze_sk AND (t IS NULL OR d.delete_ts < t))
  GROUP BY ALL)
SELECT client, month, coalesce(CAST(sum(gifts) FILTER (NOT now) AS BIGINT), 0) AS closed_gifts,
  round(coalesce(CAST(sum(revenue) FILTER (NOT now) AS DOUBLE), 0), 2) AS closed_revenue,
  coalesce(CAST(sum(gifts) FILTER (now) AS BIGINT), 0) AS current_gifts,
  round(coalesce(CAST(sum(revenue) FILTER (now) AS DOUBLE), 0), 2) AS current_revenue, round(current_revenue - closed_revenue, 2) AS restatement
FROM counted GROUP BY ALL
"""

MERGE_GIFT_BATCH = with_clean("""
SELECT * FROM clean_gifts WHERE gift_bronze_sk NOT IN (SELECT effective_pk FROM delete_lookup WHERE table_name = 'gift')
""")

DONOR_RFM_SCORES = with_clean("""
, donors AS (
  SELECT client, donor_id, CAST(max(gift_date) AS DATE) AS latest, count(*) AS frequency,
         round(CAST(sum(CAST(gift_amount AS DECIMAL(38, 10))) AS DOUBLE), 2) AS monetary FROM clean_gifts GROUP BY ALL),
ranked AS (
  SELECT *, CAST(date_diff('day', latest, max(latest) OVER (PARTITION BY client)) AS INTEGER) AS recency_days, count(*) OVER (PARTITION BY client) AS n,
         rank() OVER (PARTITION BY client ORDER BY latest) - 1 AS r, rank() OVER (PARTITION BY client ORDER BY frequency) - 1 AS f,
         rank() OVER (PARTITION BY client ORDER BY monetary) - 1 AS m FROM donors)
SELECT client, donor_id, recency_days, frequency, monetary, CAST(1 + 5 * r // n AS INTEGER) AS recency_score, CAST(1 + 5 * f // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * m // n AS INTEGER) AS monetary_score, concat(recency_score, frequency_score, monetary_score) AS rfm
FROM ranked
""".replace("\n, donors AS", ", donors AS", 1))

CAMPAIGN_FORECAST = with_clean(f"""
, mailed AS (
  SELECT *, CAST(date_diff('day', CAST(mail_date AS DATE), DATE '2024-07-01') // 7 AS INTEGER) AS weeks
  FROM (SELECT client, CampaignCode AS campaign_code, min({MAIL_DATE_SQL}) AS mail_date FROM source_code_raw WHERE CampaignCode IS NOT NULL GROUP BY ALL) m
  WHERE mail_date < TIMESTAMP '2024-07-01'),
campaigns AS (
  SELECT m.*, max(WeekNumber) AS last_week, max_by(CumResponsePct, WeekNumber) FILTER (WeekNumber <= weeks) AS pct,
         max_by(coalesce(CumRevenuePct, CumResponsePct), WeekNumber) FILTER (WeekNumber <= weeks) AS revenue_pct
  FROM mailed m JOIN response_curve r ON r.Client = m.client AND r.CampaignCode = m.campaign_code GROUP BY ALL),
brought AS (
  SELECT c.client, c.campaign_code, count(*) AS gifts, CAST(sum(CAST(gift_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
  FROM campaigns c JOIN clean_gifts g ON g.client = c.client AND g.campaign_code = c.campaign_code
    AND g.gift_date >= c.mail_date AND g.gift_date < c.mail_date + to_days(7 * weeks) GROUP BY ALL)
SELECT c.client, c.campaign_code, mail_date, weeks, coalesce(b.gifts, 0) AS gifts, coalesce(b.revenue, 0) AS revenue, weeks > last_week AS complete,
  CASE WHEN weeks > last_week THEN CAST(coalesce(b.gifts, 0) AS DOUBLE) WHEN pct <> 0 THEN 100 * coalesce(b.gifts, 0) / pct END AS forecast_gifts,
  CASE WHEN weeks > last_week THEN coalesce(b.revenue, 0) WHEN revenue_pct <> 0 THEN 100 * coalesce(b.revenue, 0) / revenue_pct END AS forecast_revenue
FROM campaigns c LEFT JOIN brought b ON b.client = c.client AND b.campaign_code = c.campaign_code
""".replace("\n, mailed AS", ", mailed AS", 1))

FISCAL_YEAR_TO_DATE = with_clean(f"""
, given AS (
  SELECT client, gift_fy, CAST((gift_month - ({FIRST_MONTH_SQL}) + 12) % 12 + 1 AS INTEGER) AS fiscal_month, CAST(gift_amount AS DECIMAL(38, 10)) AS amount FROM clean_gifts),
years AS (SELECT DISTINCT client, gift_fy FROM given),
latest AS (SELECT client, max((gift_fy, fiscal_month)) AS last FROM given GROUP BY ALL),
months AS (
  SELECT y.client, y.gift_fy, CAST(m AS INTEGER) AS fiscal_month,
    (SELECT count(*) FROM given g WHERE g.client = y.client AND g.gift_fy = y.gift_fy AND g.fiscal_month = m) AS gifts,
    (SELECT coalesce(sum(amount), 0) FROM given g WHERE g.client = y.client AND g.gift_fy = y.gift_fy AND g.fiscal_month = m) AS revenue,
    (SELECT coalesce(sum(amount), 0) FROM given g WHERE g.client = y.client AND g.gift_fy = y.gift_fy AND g.fiscal_month <= m) AS to_date,
    (SELECT CASE WHEN count(*) > 0 THEN coalesce(sum(amount) FILTER (g.fiscal_month <= m), 0) END FROM given g WHERE g.client = y.client AND g.gift_fy = y.gift_fy - 1) AS before
  FROM years y, range(1, 13) r(m))
SELECT s.client, gift_fy, fiscal_month, gifts, round(CAST(revenue AS DOUBLE), 2) AS revenue, round(CAST(to_date AS DOUBLE), 2) AS revenue_to_date,
  round(CAST(before AS DOUBLE), 2) AS last_year_to_date, CASE WHEN last_year_to_date > 0 THEN revenue_to_date / last_year_to_date END AS pace
FROM months s JOIN latest l ON l.client = s.client WHERE (gift_fy, fiscal_month) <= last
""".replace("\n, given AS", ", given AS", 1))

CLEAN_GIFT_CODES = with_clean("""
, repaired AS (
  SELECT *, CASE WHEN length(c) < 14 THEN rpad(c, 14, 'X') ELSE c END AS code FROM (SELECT *, replace(source_code, 'nan', '') AS c FROM clean_gifts) r)
SELECT gift_bronze_sk, client, regexp_replace(code, '\\.0+$', '') AS source_code,
  CASE WHEN campaign_code LIKE '%A' THEN substr(code, 1, 11) || '___' || substr(code, 12) ELSE code || '___' END AS slot_code,
  regexp_replace(list_code, '\\.0+$', '') AS list_code,
  CASE WHEN substr(regexp_replace(code, '\\.0+$', ''), 8, 4) = 'LAND' THEN 'LAND' ELSE package_id END AS package_id
FROM repaired
""".replace("\n, repaired AS", ", repaired AS", 1))

PARSE_DATE_COLUMNS = """
SELECT client, SourceCode, CASE WHEN regexp_matches(trim(MailDate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$') THEN try_cast(trim(MailDate) AS TIMESTAMP) END AS MailDate
FROM source_code_raw
"""


_FISCAL_START = "(SELECT firstMonthFiscalYear FROM tenant_settings t WHERE t.client = g.client)"
FILE_HEALTH_REPORT = f"""
WITH rules AS (SELECT client, unnest(Suppressions) AS r FROM tenant_settings),
levels AS (SELECT client, l.name AS name, l.from_amount AS low FROM (SELECT client, unnest(GiftLevels) AS l FROM tenant_settings) u
           WHERE l.name IS NOT NULL AND l.from_amount IS NOT NULL),
left_over AS (
  SELECT * FROM gift_raw g WHERE NOT EXISTS (SELECT 1 FROM rules s WHERE s.client = g.client AND s.r.name IS NOT NULL AND s.r.value =
    CASE s.r.column WHEN 'PaymentMethod' THEN PaymentMethod WHEN 'State' THEN State WHEN 'PackageID' THEN PackageID WHEN 'SourceCode' THEN SourceCode
      WHEN 'DonorID' THEN DonorID WHEN 'CampaignCode' THEN CampaignCode WHEN 'ListCode' THEN ListCode WHEN 'ZipCode' THEN ZipCode END)),
clean_gifts AS ({CLEAN_GIFTS_BODY.replace("FROM gift_raw", "FROM left_over")}),
leveled AS (
  SELECT g.client, donor_id, gift_amount, {_fy('gift_date', _FISCAL_START)} AS gift_fy,
    first_value(gift_amount) OVER (PARTITION BY g.client, donor_id ORDER BY gift_date, gift_amount DESC, gift_id) AS first_amount
  FROM clean_gifts g WHERE EXISTS (SELECT 1 FROM tenant_settings t WHERE t.client = g.client AND list_contains(ReportMenu, 'FileHealth')))
SELECT client, gift_fy, (SELECT max_by(name, low) FROM levels l WHERE l.client = v.client AND low <= first_amount) AS join_level,
  (SELECT max_by(name, low) FROM levels l WHERE l.client = v.client AND low <= gift_amount) AS gift_level,
  count(*) AS gifts, count(DISTINCT donor_id) AS donors, round(CAST(sum(CAST(gift_amount AS DECIMAL(38, 10))) AS DOUBLE), 2) AS revenue
FROM leveled v GROUP BY ALL
"""
