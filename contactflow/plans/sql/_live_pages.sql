-- Live pages with a non-empty body: the earliest successful fetch of each requested URL.
SELECT url, html FROM {{page_lookup}} WHERE live AND has_body
