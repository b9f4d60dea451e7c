"""DataFrame-to-DataFrame operators over parsed archive tables, grouped by subject.

Operators never read paths or trigger actions, with one deliberate exception:
``joins.join_dimension`` counts a dimension before deciding to broadcast it.
"""
