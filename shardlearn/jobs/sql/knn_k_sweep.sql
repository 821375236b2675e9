WITH tallied AS (
    SELECT *, row_number() OVER (PARTITION BY instance_id, k, neighbor_label ORDER BY neighbor_pos) AS n_votes
    FROM (SELECT *, unnest([1, 3, 5, 7, 9, 10]) AS k
          FROM ${instance_neighbors} WHERE split = 'test' AND neighbor_pos < 10)
    WHERE neighbor_pos < k AND n_train >= k
), winners AS (
    SELECT * FROM tallied
    QUALIFY row_number() OVER (PARTITION BY instance_id, k ORDER BY n_votes DESC, neighbor_pos) = 1
), counts AS (
    SELECT dataset_id, k, count(*) AS n_test, count(*) FILTER (neighbor_label = label) AS n_correct
    FROM winners
    GROUP BY ALL
)
SELECT *, n_correct / n_test AS accuracy,
       row_number() OVER (PARTITION BY dataset_id ORDER BY n_correct DESC, k) = 1 AS best
FROM counts
