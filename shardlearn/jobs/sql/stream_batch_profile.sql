SELECT stream_id, batch_id, count(*) AS n_rows,
       [avg(features[1]), avg(features[2]), avg(features[3]), avg(features[4]), avg(features[5]), avg(features[6])]
           AS mean_features,
       avg(label::INT) AS share_true
FROM ${stream_split}
GROUP BY stream_id, batch_id
