"""Small hand-checked elections built in memory, with copies and unusable rows mixed in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from prefspark.sources.tables import ElectionData

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)
CLOSE = dt.datetime(2026, 2, 1, 0, 0, 0)

# (election_id, format as stored, n candidates, ballots as (weight, ranking))
PROFILES = {
    1: ("soc", 4, [(42, [1, 2, 3, 4]), (26, [2, 3, 4, 1]), (15, [3, 4, 2, 1]), (17, [4, 3, 2, 1])]),
    2: ("soi", 5, [(4, [1, 2]), (3, [2, 3, 1]), (1, [3])]),
    3: ("SOC", 3, [(4, [1, 2, 3]), (3, [2, 3, 1]), (2, [3, 1, 2])]),
    4: (" soc", 3, [(5, [1, 2, 3])]),
    5: ("soc", 2, [(1, [1, 2]), (1, [2, 1])]),
    6: ("soi", 4, [(2, [1, 2, 1, 3])]),
    7: ("soc", 2, [(3000000000, [1, 2]), (1, [2, 1])]),
}
# Election 8 submits F3's support graph as pairwise counts (one count split in two rows).
PWG = [(8, 1, 2, 6), (8, 1, 3, 4), (8, 2, 1, 3), (8, 2, 3, 4), (8, 2, 3, 3), (8, 3, 1, 5), (8, 3, 2, 2),
       (8, 1, 1, 5), (8, 1, 9, 5), (8, 3, 2, None), (8, 2, 1, -1)]

# Expected scores per election, in candidate order, under each rule.
EXPECTED = {
    "plurality": {1: [42, 26, 15, 17], 2: [4, 3, 1, 0, 0], 3: [4, 3, 2], 4: [5, 0, 0], 5: [1, 1],
                  6: [2, 0, 0, 0], 7: [3000000000, 1]},
    "borda": {1: [226, 294, 273, 207], 2: [11, 13, 7, 0, 0], 3: [19, 19, 16], 4: [15, 10, 5], 5: [3, 3],
              6: [6, 4, 2, 0], 7: [6000000001, 3000000002]},
    "anti_plurality": {1: [42, 100, 100, 58], 2: [7, 7, 4, 0, 0], 3: [6, 7, 5], 4: [5, 5, 0], 5: [1, 1],
                       6: [2, 2, 2, 0], 7: [3000000000, 1]},
    "non_first_support": {1: [58, 74, 85, 83], 2: [3, 4, 3, 0, 0], 3: [5, 6, 7], 4: [0, 5, 5], 5: [1, 1],
                          6: [0, 2, 2, 0], 7: [1, 3000000000]},
    "net_support": {1: [-48, 88, 46, -86], 2: [15, 19, 2, -18, -18], 3: [2, 2, -4], 4: [10, 0, -10],
                    5: [0, 0], 6: [6, 2, -2, -6], 7: [2999999999, -2999999999], 8: [2, 2, -4]},
    "copeland": {1: [-3, 3, 1, -1], 2: [3, 2, 1, -3, -3], 3: [0, 0, 0], 4: [2, 0, -2], 5: [0, 0],
                 6: [3, 1, -1, -3], 7: [1, -1], 8: [0, 0, 0]},
    "simpson": {1: [42, 58, 32, 17], 2: [4, 3, 1, 0, 0], 3: [4, 3, 2], 4: [5, 0, 0], 5: [1, 1],
                6: [2, 0, 0, 0], 7: [3000000000, 1], 8: [4, 3, 2]},
    "degree_balance": {1: [0, 0, 0, 0], 2: [2, 2, 2, -3, -3], 3: [0, 0, 0], 4: [2, 0, -2], 5: [0, 0],
                       6: [3, 1, -1, -3], 7: [0, 0], 8: [0, 0, 0]},
}

# Support and weak-dominance edges (src, dst, weight) of some elections.
SUPPORT = {
    2: {(1, 2, 4), (1, 3, 4), (1, 4, 7), (1, 5, 7), (2, 1, 3), (2, 3, 7), (2, 4, 7), (2, 5, 7), (3, 1, 4),
        (3, 2, 1), (3, 4, 4), (3, 5, 4)},
    5: {(1, 2, 1), (2, 1, 1)},
    6: {(1, 2, 2), (1, 3, 2), (1, 4, 2), (2, 3, 2), (2, 4, 2), (3, 4, 2)},
    7: {(1, 2, 3000000000), (2, 1, 1)},
}
WEAK = {
    2: {(1, 2, 1), (1, 3, 0), (1, 4, 7), (1, 5, 7), (2, 3, 6), (2, 4, 7), (2, 5, 7), (3, 1, 0), (3, 4, 4),
        (3, 5, 4)},
    3: {(1, 2, 3), (2, 3, 5), (3, 1, 1)},
    5: {(1, 2, 0), (2, 1, 0)},
}


def fixture_data(spark: SparkSession) -> ElectionData:
    elections, candidates, ballots = [], [], []
    bid = 100
    for eid, (fmt, n, profile) in PROFILES.items():
        elections.append((eid, f"Election {eid}", fmt, n, T0, CLOSE))
        for c in range(1, n + 1):
            candidates.append((eid, c, f" {chr(64 + c)}\t"))
        for w, r in profile:
            bid += 1
            ballots.append((bid, eid, w, r, T0, T0 + dt.timedelta(seconds=5)))
    elections.append((8, "Pairwise", "pwg", 3, T0, CLOSE))
    candidates += [(8, c, chr(64 + c)) for c in (1, 2, 3)]
    candidates.append((1, 1, " A\t"))  # an exact copy of a candidate row
    ballots += [
        (101, 1, 42, [1, 2, 3, 4], T0, T0 + dt.timedelta(seconds=5)),  # redelivered copy of ballot 101
        (900, 1, 5, [1, 9, 2], T0, T0),  # undeclared candidate 9
        (901, 2, -3, [1], T0, T0),  # negative weight
        (902, 2, None, [1], T0, T0),  # no weight
        (903, 2, 2, [1, None], T0, T0),  # null element
        (904, 2, 2, None, T0, T0),  # no ranking
        (905, 8, 2, [1, 2], T0, T0),  # ballot for a pairwise-count election
        (906, 77, 2, [1, 2], T0, T0),  # unknown election
        (907, 2, 0, [4, 5], None, CLOSE + dt.timedelta(days=1)),  # zero weight, late, no cast time
    ]
    e_schema = "election_id bigint, title string, ballot_format string, n_declared int, opened_at timestamp, closed_at timestamp"
    c_schema = "election_id bigint, candidate_id bigint, name string"
    b_schema = ("ballot_id bigint, election_id bigint, weight bigint, ranking array<bigint>, "
                "cast_at timestamp, received_at timestamp")
    p_schema = "election_id bigint, src bigint, dst bigint, weight bigint"
    return ElectionData(spark.createDataFrame(elections, e_schema), spark.createDataFrame(candidates, c_schema),
                        spark.createDataFrame(ballots, b_schema), spark.createDataFrame(PWG, p_schema))
