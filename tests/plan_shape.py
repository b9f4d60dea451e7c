"""What a plan sends whole to every task."""

import re


def broadcasts_expanded_rows(df) -> bool:
    """Whether a broadcast gathers rows that ``explode`` has multiplied."""
    inside = None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = re.search(r"[A-Za-z*]|$", line).start()
        if inside is not None and depth <= inside:
            inside = None
        if inside is None and "BroadcastExchange" in line:
            inside = depth
        if inside is not None and "Generate explode" in line:
            return True
    return False
