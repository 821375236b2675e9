-- Well-shaped train and test instances with a label of their data set.
SELECT * FROM ${shaped_instances} WHERE label BETWEEN 0 AND n_classes - 1 AND split IN ('train', 'test')
