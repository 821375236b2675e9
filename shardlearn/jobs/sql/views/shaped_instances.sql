-- Catalogued instances with exactly their data set's number of finite features.
SELECT * FROM instances JOIN datasets USING (dataset_id)
WHERE len(features) = n_features AND len(list_filter(features, lambda x: isfinite(x))) = n_features
