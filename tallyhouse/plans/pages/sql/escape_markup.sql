SELECT page_id, replace(replace(replace(html, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS as_text,
       replace(as_text, '"', '&quot;') AS as_attribute,
       replace(replace(replace(upper(replace(url, 'ß', 'ss')), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS heading
FROM pages
