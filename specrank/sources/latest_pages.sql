-- One current copy per URL: largest fetched_at, ties largest page_id.
SELECT page_id, url, fetched_at, crawl_id, html
FROM catalog_pages
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
