"""Query plan utilities shared by the operators: row numbering, skew handling, iteration and storage."""
