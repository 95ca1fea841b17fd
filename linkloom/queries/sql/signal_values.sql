SELECT page_id,
       unnest(['score', 'pageview', 'editcount', 'descriptionsize']) AS signal,
       unnest([score, pageview, editcount, descriptionsize]) AS amount
FROM publish_search_documents
