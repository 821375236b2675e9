"""Cascade networks, in which each hidden unit takes the features and the outputs of all earlier units as input.

Each network is a table row. ``hidden_units`` lists ``transfer``, ``weights`` and ``bias`` per unit, in the order
added. ``output_units`` lists ``weights`` and ``bias``: one sigmoid output for two classes, otherwise one softmax
output per class. A unit's weights are ordered with the features first, then the hidden units.
"""
