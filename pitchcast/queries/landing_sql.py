"""DuckDB SQL equivalents of the queries in `landing`."""

PAGES = r"""
SELECT fetch_id, fetched_at, kind, doc_key,
       CASE WHEN kind IS NULL THEN 'other_page'
            WHEN literal IS NULL THEN 'no_data'
            WHEN json_valid(text) AND ltrim(text)[1] = if(kind = 'matches', '[', '{') THEN 'ok'
            ELSE 'bad_json' END AS status,
       CASE WHEN status = 'ok' THEN text END AS payload
FROM (
    SELECT *,
           regexp_replace(regexp_replace(url, '[?#].*', ''), '/$', '') AS path,
           nullif(regexp_extract(path, '/league/([^/]+/[0-9]+)$', 1), '') AS league_key,
           coalesce(league_key, nullif(regexp_extract(path, '/match/([0-9]+)$', 1), '')) AS doc_key,
           CASE WHEN league_key IS NOT NULL THEN 'matches' WHEN doc_key IS NOT NULL THEN 'shots' END AS kind,
           if(kind = 'matches',
              regexp_extract_all(html, '(?s)var\s+datesData\s+=\s+JSON\.parse\(''(.*?)''\)', 1),
              regexp_extract_all(html, '(?s)var\s+shotsData\s+=\s+JSON\.parse\(''(.*?)''\)', 1))[1] AS literal,
           regexp_replace(try_cast('"' || replace(literal, '\x', '\u00') || '"' AS JSON) ->> '$', '\s+', ' ', 'g')
               AS text
    FROM (SELECT DISTINCT * FROM site_pages))
"""

LATEST_PAGES = f"""
SELECT * FROM ({PAGES}) WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY kind, doc_key ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

STORED_DOCUMENTS = """
SELECT 'matches' AS kind, l.name || '/' || s.name AS doc_key, json AS payload
FROM base_matches JOIN base_league l ON l.id = league_id JOIN base_season s ON s.id = season_id
UNION ALL SELECT 'shots', match_id::VARCHAR, json FROM base_shots
"""

PAYLOAD_RECORDS = "if(kind = 'matches', payload -> '$[*]', (payload -> '$.h[*]') || (payload -> '$.a[*]'))"


def _documents_after_ingest_sql(page_filter: str) -> str:
    """Build SQL for all documents, with record counts and total xG, after ingesting pages matching `page_filter`."""
    return f"""
    WITH stored AS ({STORED_DOCUMENTS}),
    wanted AS (SELECT * FROM ({LATEST_PAGES}) WHERE {page_filter}),
    listed AS (SELECT unnest(payload -> '$[*]') AS e FROM wanted WHERE kind = 'matches'),
    landed AS (
        SELECT * FROM wanted
        WHERE kind = 'matches' OR doc_key IN (SELECT e ->> 'id' FROM listed WHERE (e ->> 'isResult') = 'true')),
    merged AS (
        SELECT kind, doc_key, fetch_id, coalesce(landed.payload, stored.payload) AS payload,
               CASE WHEN fetch_id IS NULL THEN 'kept' WHEN stored.payload IS NULL THEN 'inserted'
                    ELSE 'replaced' END AS action
        FROM stored FULL JOIN landed USING (kind, doc_key))
    SELECT *, {PAYLOAD_RECORDS} AS elements, len(elements) AS records,
           coalesce(list_sum(flatten(list_transform(
               elements, lambda e: try_cast([e ->> '$.xG', e ->> '$.xG.h', e ->> '$.xG.a'] AS DOUBLE[])))), 0) AS xg
    FROM merged
    """


EXTRACT_EMBEDDED_JSON = (
    f"SELECT fetch_id, kind, doc_key, status, payload FROM ({PAGES})"
)

URL_PARTS = """
SELECT DISTINCT fetch_id,
       split_part(split_part(s, '/', 1), '?', 1) AS host,
       CASE WHEN contains(s, '/') THEN split_part(s[strpos(s, '/') + 1:], '?', 1)
            WHEN contains(s, '?') THEN '' ELSE s END AS path,
       nullif(split_part(split_part(url, 'ref=', 2), '&', 1), '') AS ref
FROM (SELECT *, replace(replace(url, 'http://', ''), 'https://', '') AS s FROM site_pages)
"""

CRAWL_CALENDAR = """
WITH fetched AS (SELECT DISTINCT fetch_id, date_trunc('hour', fetched_at) AS date_hour FROM site_pages)
SELECT date_hour, count(fetch_id) AS fetches
FROM (SELECT unnest(generate_series(min(date_hour), max(date_hour), INTERVAL 1 HOUR)) AS date_hour FROM fetched)
LEFT JOIN fetched USING (date_hour) GROUP BY ALL
"""

INGEST_PAGES = f"""
WITH documents AS ({_documents_after_ingest_sql("doc_key NOT IN (SELECT doc_key FROM stored)")})
SELECT split_part(l.doc_key, '/', 1) AS league, l.doc_key[length(league) + 2:] AS season, l.action,
       l.records AS matches, len(list_filter(l.elements, lambda e: (e ->> 'isResult') = 'true')) AS finished,
       coalesce(sum(s.records), 0)::BIGINT AS shots, coalesce(sum(s.xg), 0) AS xg
FROM (SELECT *, payload ->> '$[*].id' AS ids FROM documents WHERE kind = 'matches') l
LEFT JOIN (SELECT doc_key, records, xg FROM documents WHERE kind = 'shots') s ON list_contains(ids, s.doc_key)
GROUP BY ALL
"""

REFRESHED_DOCUMENTS = _documents_after_ingest_sql("true")

INGEST_PAGES_REFRESH = (
    f"SELECT kind, doc_key, action, fetch_id, records, xg FROM ({REFRESHED_DOCUMENTS})"
)

FETCH_BACKLOG = f"""
WITH documents AS ({REFRESHED_DOCUMENTS}), fetched AS ({PAGES}),
listing AS (SELECT doc_key, action, unnest(elements) AS e FROM documents WHERE kind = 'matches'),
known AS (
    SELECT DISTINCT split_part(doc_key, '/', 1) AS league, split_part(doc_key, '/', -1) AS season
    FROM (SELECT kind, doc_key FROM documents UNION SELECT kind, doc_key FROM fetched) WHERE kind = 'matches'),
needed AS (
    SELECT 'matches' AS kind, a.league || '/' || b.season AS doc_key FROM known a, known b
    UNION SELECT 'shots', try_cast(e ->> 'id' AS BIGINT)::VARCHAR FROM listing WHERE (e ->> 'isResult') = 'true'),
backlog AS (
    SELECT *, 'missing' AS reason FROM needed ANTI JOIN documents USING (kind, doc_key) WHERE doc_key IS NOT NULL
    UNION SELECT 'matches', doc_key, 'outdated' FROM listing
    WHERE action = 'kept' AND (e ->> 'isResult') = 'false'
      AND try_strptime(e ->> 'datetime', '%Y-%m-%d %H:%M:%S') < (SELECT max(fetched_at) FROM site_pages))
SELECT kind, doc_key, reason, count(DISTINCT fetch_id) AS attempts, max(fetched_at) AS last_fetched_at,
       last(status ORDER BY fetched_at, fetch_id) AS last_status
FROM backlog LEFT JOIN fetched USING (kind, doc_key) GROUP BY ALL
"""

UNION_RELATIONS = """
SELECT 'base_matches' AS source, * EXCLUDE (json) FROM base_matches
UNION ALL BY NAME SELECT 'base_shots' AS source, * EXCLUDE (json) FROM base_shots
UNION ALL BY NAME SELECT 'base_resimulation' AS source, * EXCLUDE (json) FROM base_resimulation
UNION ALL BY NAME SELECT 'base_backtest' AS source, * EXCLUDE (json) REPLACE (date::VARCHAR AS date) FROM base_backtest
"""
