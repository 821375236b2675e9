"""Soft-margin support-vector machines, one per group of rows.

``fitting.fit`` is the entry point. Small groups are solved in a single task. Large groups use a distributed
solver: ``interior`` when the kernel has few explicit features, and ``decomposition`` otherwise.

Coefficients are signed: ``coef`` is the dual variable times +1 for a true label and -1 for a false one.
"""
