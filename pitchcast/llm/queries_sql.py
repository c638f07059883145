"""DuckDB equivalents of the entry points in `queries` that can be expressed in plain SQL."""


def _shingles_sql(table: str, key: str) -> str:
    return rf"""
    SELECT DISTINCT {key}, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS shingle
    FROM (SELECT {key}, regexp_extract_all(lower(text), '[\p{{L}}\p{{M}}\p{{N}}]+') AS words FROM {table})
    """


BENCHMARK_LEAKS = f"""
SELECT doc_id, item_id, count(*)::INT AS shared_shingles, any_value(size)::INT AS item_shingles,
       shared_shingles / item_shingles AS containment
FROM ({_shingles_sql("documents", "doc_id")})
JOIN (SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM ({_shingles_sql("benchmark", "item_id")})) USING (shingle)
GROUP BY doc_id, item_id HAVING containment >= 0.8
"""
