SELECT ou, account_id, fetched_at, page_no, error
FROM cost_pages JOIN {{account_registry}} USING (account_id)
