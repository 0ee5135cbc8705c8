SELECT DISTINCT store_key FROM click_store WHERE starts_with(store_key, 'click:')
