SELECT dt, sku_id, comments, good_comments, bad_comments FROM comments WHERE dt IS NOT NULL AND sku_id IS NOT NULL
