"""DataFrame operators.

All operators follow the same column conventions. ``keys`` names the non-null columns that identify independent groups,
such as datasets or streams. Within a group, ``row_id`` (bigint) identifies and orders the rows, ``features``
is a fixed-length array of finite numbers, and ``label`` is the class. Other columns pass through.
"""
