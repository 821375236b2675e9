SELECT * FROM ${feed_pairs}
