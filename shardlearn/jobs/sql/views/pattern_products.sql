-- Per data set, the summed products of two positions of its training patterns, with a zero diagonal.
SELECT dataset_id, a.pos AS i, b.pos AS j, count(*) AS n, sum(if(a.pos = b.pos, 0, a.value * b.value)) AS total
FROM ${pattern_values} a JOIN ${pattern_values} b USING (dataset_id, instance_id, split)
WHERE split = 'train'
GROUP BY ALL
