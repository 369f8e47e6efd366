-- One row per crawl run: lines, corrupt lines, distinct and repeated URLs,
-- and whether line numbers are exactly 1..lines.
SELECT r.crawl_id, r.outcome,
    CAST(count(l.line_id) AS BIGINT) AS lines,
    CAST(count(l.line_id) FILTER (WHERE l.corrupt) AS BIGINT) AS corrupt,
    CAST(count(DISTINCT l.url) FILTER (WHERE NOT l.corrupt) AS BIGINT) AS urls,
    CAST(count(l.line_id) FILTER (WHERE NOT l.corrupt) - count(DISTINCT l.url) FILTER (WHERE NOT l.corrupt) AS BIGINT) AS repeated,
    count(l.line_id) = 0 OR (
        min(l.line_no) = 1 AND max(l.line_no) = count(l.line_id) AND count(DISTINCT l.line_no) = count(l.line_id)
    ) AS gap_free
FROM crawl_runs r
LEFT JOIN scanned_lines l ON l.crawl_id = r.crawl_id
GROUP BY r.crawl_id, r.outcome
