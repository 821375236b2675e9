SELECT * REPLACE (pixels::FLOAT[] AS pixels) FROM ${mean_digits}
