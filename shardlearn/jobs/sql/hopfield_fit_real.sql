SELECT dataset_id, i, j, (total / n)::FLOAT AS weight FROM ${pattern_products}
