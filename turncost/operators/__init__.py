"""DataFrame-in, DataFrame-out operators of the turn-cost job and its reports."""
