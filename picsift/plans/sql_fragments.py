"""SQL text shared by the reference queries (DuckDB dialect).

``JUDGED_ATTEMPTS`` is a WITH-clause defining ``attempts`` (one row per
attempt_id), ``profiled`` (format, width, height from the header bytes,
walking JPEG segments with a recursive CTE) and ``judged`` (fetch outcome,
reason and acceptance per source profile).
"""

from __future__ import annotations


def _be(off: str, n: int) -> str:
    """Big-endian unsigned integer of n bytes at byte offset ``off`` of hex text ``hx``."""
    return (
        f"(CASE WHEN length(hx) >= 2 * (({off}) + {n}) "
        f"THEN ('0x' || substr(hx, 2 * ({off}) + 1, {2 * n}))::BIGINT END)"
    )


def _le(off: int, n: int) -> str:
    parts = " + ".join(f"({_be(str(off + i), 1)} << {8 * i})" for i in range(n))
    return f"(CASE WHEN length(hx) >= {2 * (off + n)} THEN {parts} END)"


_KIND = _be("p + 1", 1)
_SOF = f"(length(hx) >= 2 * (p + 2) AND {_be('p', 1)} = 255 AND {_KIND} BETWEEN 192 AND 195)"
_SKIP = (
    f"(length(hx) >= 2 * (p + 2) AND {_be('p', 1)} = 255 AND NOT ({_KIND} BETWEEN 192 AND 195) "
    f"AND {_be('p + 2', 2)} >= 2)"
)

JUDGED_ATTEMPTS = f"""
WITH RECURSIVE
attempts AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_log),
hexed AS (SELECT attempt_id, hex(body_head) AS hx FROM attempts WHERE body_head IS NOT NULL),
fmt AS (
  SELECT attempt_id, hx,
    CASE WHEN substr(hx, 1, 4) = 'FFD8' THEN 'jpeg'
         WHEN substr(hx, 1, 16) = '89504E470D0A1A0A' THEN 'png'
         WHEN substr(hx, 1, 8) = '52494646' AND substr(hx, 17, 8) = '57454250' THEN 'webp'
         WHEN substr(hx, 1, 12) IN ('474946383761', '474946383961') THEN 'gif'
    END AS format
  FROM hexed
),
walk(attempt_id, hx, p, w, h, done) AS (
  SELECT attempt_id, hx, 2::BIGINT, NULL::BIGINT, NULL::BIGINT, false FROM fmt WHERE format = 'jpeg'
  UNION ALL
  SELECT attempt_id, hx,
    CASE WHEN {_SOF} THEN p WHEN {_SKIP} THEN p + 2 + {_be('p + 2', 2)} ELSE p END,
    CASE WHEN {_SOF} THEN {_be('p + 7', 2)} END,
    CASE WHEN {_SOF} THEN {_be('p + 5', 2)} END,
    NOT {_SKIP}
  FROM walk WHERE NOT done
),
jpeg AS (SELECT attempt_id, w, h FROM walk WHERE done),
sized AS (
  SELECT f.attempt_id, f.format,
    CASE WHEN f.format = 'png' THEN {_be('16', 4)}
         WHEN f.format = 'gif' THEN {_le(6, 2)}
         WHEN f.format = 'webp' AND substr(hx, 25, 8) = '56503858' THEN {_le(24, 3)} + 1
         WHEN f.format = 'jpeg' THEN j.w END AS w,
    CASE WHEN f.format = 'png' THEN {_be('20', 4)}
         WHEN f.format = 'gif' THEN {_le(8, 2)}
         WHEN f.format = 'webp' AND substr(hx, 25, 8) = '56503858' THEN {_le(27, 3)} + 1
         WHEN f.format = 'jpeg' THEN j.h END AS h
  FROM fmt f LEFT JOIN jpeg j USING (attempt_id)
),
profiled AS (
  SELECT a.*, s.format,
    CASE WHEN s.w > 0 AND s.h > 0 THEN s.w::INTEGER END AS width,
    CASE WHEN s.w > 0 AND s.h > 0 THEN s.h::INTEGER END AS height
  FROM attempts a LEFT JOIN sized s USING (attempt_id)
),
judged AS (
  SELECT *,
    (error IS NULL AND status IS NOT NULL AND status < 400) AS fetched_ok,
    CASE WHEN error IS NOT NULL OR status IS NULL THEN 'transport_error'
         WHEN status >= 400 THEN 'http_error'
         WHEN source IN ('sample_dataset', 'gallery', 'coco_dataset') THEN
           CASE WHEN coalesce(n_bytes, 0) < 5000 THEN 'too_few_bytes'
                WHEN width IS NULL OR height IS NULL THEN 'undecodable'
                WHEN width < 400 OR height < 300 THEN 'too_small'
                WHEN width::BIGINT > 3 * height::BIGINT OR 10 * width::BIGINT < 3 * height::BIGINT THEN 'bad_aspect'
                ELSE 'ok' END
         ELSE
           CASE WHEN coalesce(n_bytes, 0) < 1024 THEN 'too_few_bytes'
                WHEN width IS NULL OR height IS NULL THEN 'undecodable'
                WHEN width < 300 OR height < 300 THEN 'too_small'
                ELSE 'ok' END
    END AS reason
  FROM profiled
),
first_success AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source, source_url
      ORDER BY run_id NULLS FIRST, seq.source_idx NULLS FIRST, seq.query_idx NULLS FIRST,
               seq.page NULLS FIRST, seq.pos NULLS FIRST, attempt_id NULLS FIRST) AS rn_first
    FROM judged WHERE reason = 'ok'
  ) WHERE rn_first = 1
)
"""

# Strict and basic verdicts as standalone CASE expressions over n_bytes, width, height.
STRICT_REASON = """CASE WHEN coalesce(n_bytes, 0) < 5000 THEN 'too_few_bytes'
     WHEN width IS NULL OR height IS NULL THEN 'undecodable'
     WHEN width < 400 OR height < 300 THEN 'too_small'
     WHEN width::BIGINT > 3 * height::BIGINT OR 10 * width::BIGINT < 3 * height::BIGINT THEN 'bad_aspect'
     ELSE 'ok' END"""
BASIC_REASON = """CASE WHEN coalesce(n_bytes, 0) < 1024 THEN 'too_few_bytes'
     WHEN width IS NULL OR height IS NULL THEN 'undecodable'
     WHEN width < 300 OR height < 300 THEN 'too_small'
     ELSE 'ok' END"""

# Attempt order inside a window or ORDER BY.
ATTEMPT_ORDER = (
    "run_id NULLS FIRST, seq.source_idx NULLS FIRST, seq.query_idx NULLS FIRST, "
    "seq.page NULLS FIRST, seq.pos NULLS FIRST, attempt_id NULLS FIRST"
)

# Host of a URL: authority after the first '//', no userinfo or port, lower-cased.
HOST_EXPR = (
    "CASE WHEN contains(source_url, '//') THEN lower(regexp_replace("
    "regexp_replace(regexp_extract(source_url, '//([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) END"
)

# Extension rules of generated filenames.
PATH_EXT = (
    "CASE WHEN lower(string_split(regexp_replace(regexp_extract(source_url, "
    "'^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', ''), '.')[-1]) "
    "IN ('jpg', 'jpeg', 'png', 'webp') THEN lower(string_split(regexp_replace(regexp_extract(source_url, "
    "'^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1), ';[^/]*$', ''), '.')[-1]) ELSE 'jpg' END"
)
RAW_EXT = (
    "CASE WHEN lower(string_split(source_url, '.')[-1]) IN ('jpg', 'jpeg', 'png', 'webp') "
    "THEN lower(string_split(source_url, '.')[-1]) ELSE 'jpg' END"
)
