"""DataFrame transformations that build the star schema.

Backfills, repairs and reports compose these functions. The daily load runs the editable SQL
statements in `stampbook/plans/statements` instead, and the tests check that both are equivalent.
"""
