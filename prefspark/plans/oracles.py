"""Reference SQL (DuckDB dialect) stating what the election jobs return.

Each constant is a complete query over views named after the input tables
(elections, candidates, ballots, pairwise_counts). They follow the definitions
directly, e.g. support counts every (ballot, candidate, opponent) triple instead
of using the listed/above identity the Spark jobs use, so comparing the two
checks the rewrite as well as the code. Tests run them on small tables.
"""

from __future__ import annotations

# Shared common table expressions: normalized elections, declared candidates with
# trimmed names, each ballot once with its verdict, and valid ballots with their
# rankings reduced to first occurrences.
PRELUDE = r"""
WITH el AS (
  SELECT election_id, lower(trim(ballot_format)) AS fmt, closed_at, n_declared FROM elections
), cand AS (
  SELECT election_id, candidate_id, any_value(trim(name, ' ' || chr(9))) AS name
  FROM candidates GROUP BY election_id, candidate_id
), ncand AS (
  SELECT election_id, count(*) AS n FROM cand GROUP BY election_id
), b1 AS (
  SELECT * FROM ballots QUALIFY row_number() OVER (PARTITION BY ballot_id ORDER BY received_at) = 1
), raw_elems AS (
  SELECT ballot_id, election_id, unnest(ranking) AS x, generate_subscripts(ranking, 1) AS i FROM b1
), undeclared AS (
  SELECT DISTINCT r.ballot_id FROM raw_elems r
  LEFT JOIN cand c ON c.election_id = r.election_id AND c.candidate_id = r.x
  WHERE r.x IS NOT NULL AND c.candidate_id IS NULL
), judged AS (
  SELECT b.ballot_id, b.election_id, b.weight, b.ranking, b.cast_at, b.received_at, el.fmt, el.closed_at,
    CASE WHEN el.election_id IS NULL THEN 'unknown_election'
         WHEN el.fmt = 'pwg' THEN 'wrong_format'
         WHEN b.weight IS NULL THEN 'null_weight'
         WHEN b.weight < 0 THEN 'negative_weight'
         WHEN b.ranking IS NULL THEN 'null_ranking'
         WHEN list_count(b.ranking) < len(b.ranking) THEN 'null_candidate'
         WHEN u.ballot_id IS NOT NULL THEN 'undeclared_candidate' END AS reason
  FROM b1 b LEFT JOIN el ON el.election_id = b.election_id
  LEFT JOIN undeclared u ON u.ballot_id = b.ballot_id
), firsts AS (
  SELECT r.ballot_id, r.x AS candidate_id, min(r.i) AS fi FROM raw_elems r
  JOIN judged j ON j.ballot_id = r.ballot_id AND j.reason IS NULL GROUP BY r.ballot_id, r.x
), vpos AS (
  SELECT f.ballot_id, j.election_id, j.weight, j.fmt, f.candidate_id, f.fi - 1 AS first_index,
         row_number() OVER (PARTITION BY f.ballot_id ORDER BY f.fi) - 1 AS pos,
         count(*) OVER (PARTITION BY f.ballot_id) AS k
  FROM firsts f JOIN judged j ON j.ballot_id = f.ballot_id
), vb AS (
  SELECT j.ballot_id, j.election_id, j.weight, j.fmt, j.cast_at, j.received_at,
         coalesce((SELECT list(v.candidate_id ORDER BY v.pos) FROM vpos v WHERE v.ballot_id = j.ballot_id),
                  []::BIGINT[]) AS ranking
  FROM judged j WHERE j.reason IS NULL
), scope AS (
  SELECT el.election_id, el.fmt, coalesce(ncand.n, 0) AS n FROM el LEFT JOIN ncand USING (election_id)
), vcand AS (
  SELECT c.election_id, c.candidate_id, c.name, s.fmt, s.n FROM cand c JOIN scope s USING (election_id)
), tallies AS (
  SELECT v.election_id, v.candidate_id,
         sum(v.weight * (v.k - v.pos)) AS borda,
         sum(CASE WHEN v.pos = 0 THEN v.weight ELSE 0 END) AS plurality,
         sum(CASE WHEN v.pos < s.n - 1 THEN v.weight ELSE 0 END) AS anti_plurality,
         sum(CASE WHEN v.pos > 0 THEN v.weight ELSE 0 END) AS non_first,
         sum(v.weight) AS listed_weight, count(*) AS listed_ballots
  FROM vpos v JOIN scope s USING (election_id) GROUP BY v.election_id, v.candidate_id
), ballot_support AS (
  SELECT a.election_id, a.candidate_id AS src, c.candidate_id AS dst, sum(a.weight) AS weight
  FROM vpos a JOIN vcand c ON c.election_id = a.election_id AND c.candidate_id <> a.candidate_id
  LEFT JOIN vpos b ON b.ballot_id = a.ballot_id AND b.candidate_id = c.candidate_id
  WHERE b.ballot_id IS NULL OR b.pos > a.pos
  GROUP BY ALL HAVING sum(a.weight) > 0
), pwg_rows AS (
  SELECT p.election_id, p.src, p.dst, p.weight FROM pairwise_counts p
  JOIN scope s ON s.election_id = p.election_id AND s.fmt = 'pwg'
  JOIN cand c1 ON c1.election_id = p.election_id AND c1.candidate_id = p.src
  JOIN cand c2 ON c2.election_id = p.election_id AND c2.candidate_id = p.dst
  WHERE p.weight IS NOT NULL AND p.weight >= 0 AND p.src <> p.dst
), pwg_support AS (
  SELECT election_id, src, dst, sum(weight) AS weight FROM pwg_rows GROUP BY ALL
), support AS (
  SELECT election_id, src, dst, weight FROM ballot_support
  UNION ALL SELECT election_id, src, dst, weight FROM pwg_support
), grid AS (
  SELECT a.election_id, a.candidate_id AS a, b.candidate_id AS b
  FROM vcand a JOIN vcand b ON a.election_id = b.election_id AND a.candidate_id <> b.candidate_id
), h2h AS (
  SELECT g.election_id, g.a, g.b, coalesce(f.weight, 0) AS n_for, coalesce(r.weight, 0) AS n_against,
         coalesce(f.weight, 0) - coalesce(r.weight, 0) AS margin,
         f.weight IS NOT NULL OR r.weight IS NOT NULL AS compared
  FROM grid g LEFT JOIN support f ON f.election_id = g.election_id AND f.src = g.a AND f.dst = g.b
  LEFT JOIN support r ON r.election_id = g.election_id AND r.src = g.b AND r.dst = g.a
), rule_scores AS (
  SELECT c.election_id, c.candidate_id, c.name, c.fmt, c.n,
         coalesce(t.borda, 0) AS borda, coalesce(t.plurality, 0) AS plurality,
         coalesce(t.anti_plurality, 0) AS anti_plurality, coalesce(t.non_first, 0) AS non_first,
         coalesce((SELECT sum(weight) FROM support s WHERE s.election_id = c.election_id AND s.src = c.candidate_id), 0)
         - coalesce((SELECT sum(weight) FROM support s WHERE s.election_id = c.election_id AND s.dst = c.candidate_id), 0)
           AS net_support,
         coalesce((SELECT count(*) FROM support s WHERE s.election_id = c.election_id AND s.src = c.candidate_id), 0)
         - coalesce((SELECT count(*) FROM support s WHERE s.election_id = c.election_id AND s.dst = c.candidate_id), 0)
           AS degree_balance,
         coalesce((SELECT sum(sign(h.margin)) FROM h2h h WHERE h.election_id = c.election_id AND h.a = c.candidate_id), 0)
           AS copeland,
         coalesce((SELECT min(h.n_for) FROM h2h h WHERE h.election_id = c.election_id AND h.a = c.candidate_id), 0)
           AS simpson
  FROM vcand c LEFT JOIN tallies t ON t.election_id = c.election_id AND t.candidate_id = c.candidate_id
)
"""


def _scores(rule: str, formats: str) -> str:
    return PRELUDE + f"""
SELECT election_id, candidate_id, name, CAST({rule} AS BIGINT) AS score
FROM rule_scores WHERE fmt IN ({formats})"""


def _winner(rule: str, formats: str) -> str:
    return PRELUDE + f"""
SELECT election_id, w.c AS candidate_id, w.n AS name, CAST(w.s AS BIGINT) AS score
FROM (SELECT election_id, arg_max({{'c': candidate_id, 'n': name, 's': {rule}}}, ({rule}, -candidate_id)) AS w
      FROM rule_scores WHERE fmt IN ({formats}) GROUP BY election_id)"""


RANKED = "'soc', 'soi'"
ALL = "'soc', 'soi', 'pwg'"

CLEAN_BALLOTS_SQL = PRELUDE + """
SELECT ballot_id, election_id, weight, ranking, cast_at, received_at FROM vb WHERE fmt IN ('soc', 'soi')"""

BALLOT_POSITIONS_SQL = PRELUDE + """
SELECT election_id, ballot_id, weight, candidate_id, CAST(pos AS BIGINT) AS pos, CAST(first_index AS BIGINT) AS first_index
FROM vpos WHERE fmt IN ('soc', 'soi')"""

BORDA_COMPLETE_SQL = _scores("borda", "'soc'")
BORDA_INCOMPLETE_SQL = _scores("borda", "'soi'")
PLURALITY_COMPLETE_SQL = _scores("plurality", "'soc'")
PLURALITY_INCOMPLETE_SQL = _scores("plurality", "'soi'")
NON_FIRST_SUPPORT_SQL = _scores("non_first", "'soc'")
ANTI_PLURALITY_COMPLETE_SQL = _scores("anti_plurality", "'soc'")
ANTI_PLURALITY_INCOMPLETE_SQL = _scores("anti_plurality", "'soi'")
NET_SUPPORT_SQL = _scores("net_support", ALL)
DEGREE_BALANCE_SQL = _scores("degree_balance", ALL)
COPELAND_SQL = _scores("copeland", ALL)
SIMPSON_SCORES_SQL = _scores("simpson", ALL)

PAIRWISE_RANKED_SQL = PRELUDE + """
SELECT a.election_id, a.candidate_id AS src, b.candidate_id AS dst, CAST(sum(a.weight) AS BIGINT) AS weight
FROM vpos a JOIN vpos b ON a.ballot_id = b.ballot_id AND a.pos < b.pos
WHERE a.fmt IN ('soc', 'soi') GROUP BY ALL HAVING sum(a.weight) > 0"""

PAIRWISE_UNRANKED_SQL = PRELUDE + """
SELECT a.election_id, a.candidate_id AS src, c.candidate_id AS dst, CAST(sum(a.weight) AS BIGINT) AS weight
FROM vpos a JOIN vcand c ON c.election_id = a.election_id AND c.candidate_id <> a.candidate_id
LEFT JOIN vpos b ON b.ballot_id = a.ballot_id AND b.candidate_id = c.candidate_id
WHERE b.ballot_id IS NULL AND a.fmt IN ('soc', 'soi') GROUP BY ALL HAVING sum(a.weight) > 0"""

PAIRWISE_SUPPORT_SQL = PRELUDE + """
SELECT election_id, src, dst, CAST(weight AS BIGINT) AS weight FROM ballot_support"""

PAIRWISE_COUNTS_GRAPH_SQL = PRELUDE + """
SELECT election_id, src, dst, CAST(weight AS BIGINT) AS weight FROM pwg_support"""

PAIRWISE_MARGINS_SQL = PRELUDE + """
SELECT election_id, a AS src, b AS dst, CAST(margin AS BIGINT) AS weight FROM h2h WHERE compared"""

WEAK_DOMINANCE_SQL = PRELUDE + """
SELECT election_id, a AS src, b AS dst, CAST(margin AS BIGINT) AS weight FROM h2h WHERE compared AND margin >= 0"""

STRICT_DOMINANCE_SQL = PRELUDE + """
SELECT election_id, a AS src, b AS dst, CAST(margin AS BIGINT) AS weight FROM h2h WHERE compared AND margin > 0"""

REMOVE_SCORES_SQL = PRELUDE + """
SELECT election_id, candidate_id, name FROM cand"""


def _scored_dominance(cond: str) -> str:
    return PRELUDE + f"""
SELECT h.election_id, h.a AS src, h.b AS dst, CAST(h.margin AS BIGINT) AS margin,
       CAST(s1.net_support AS BIGINT) AS src_score, CAST(s2.net_support AS BIGINT) AS dst_score
FROM h2h h JOIN rule_scores s1 ON s1.election_id = h.election_id AND s1.candidate_id = h.a
JOIN rule_scores s2 ON s2.election_id = h.election_id AND s2.candidate_id = h.b
WHERE h.compared AND h.margin {cond} 0"""


WEAK_DOMINANCE_SCORED_SQL = _scored_dominance(">=")
STRICT_DOMINANCE_SCORED_SQL = _scored_dominance(">")

SIMPSON_SCORES_EXISTING_EDGES_SQL = PRELUDE + """
SELECT s.election_id, s.src AS candidate_id, c.name, CAST(min(s.weight) AS BIGINT) AS score
FROM support s JOIN cand c ON c.election_id = s.election_id AND c.candidate_id = s.src GROUP BY ALL"""

WINNER_FROM_SCORES_SQL = _winner("borda", RANKED)
WINNER_FROM_GRAPH_SQL = _winner("net_support", ALL)
SIMPSON_WINNER_SQL = _winner("simpson", ALL)
COPELAND_WINNER_SQL = _winner("copeland", ALL)

TIED_WINNERS_SQL = PRELUDE + """
, leaders AS (
  SELECT election_id, candidate_id, name, copeland FROM rule_scores WHERE fmt IN ('soc', 'soi', 'pwg')
  QUALIFY copeland = max(copeland) OVER (PARTITION BY election_id))
SELECT election_id, candidate_id, name, CAST(copeland AS BIGINT) AS score,
       count(*) OVER (PARTITION BY election_id) AS n_tied
FROM leaders"""

STANDINGS_SQL = PRELUDE + """
SELECT election_id, candidate_id, name, CAST(borda AS BIGINT) AS score,
       CAST(rank() OVER (PARTITION BY election_id ORDER BY borda DESC) AS BIGINT) AS place
FROM rule_scores WHERE fmt IN ('soc', 'soi')"""

TOP_K_CANDIDATES_SQL = PRELUDE + """
SELECT election_id, CAST(row_number() OVER (PARTITION BY election_id ORDER BY borda DESC, candidate_id) AS INTEGER) AS position,
       candidate_id, name, CAST(borda AS BIGINT) AS score
FROM rule_scores WHERE fmt IN ('soc', 'soi')
QUALIFY row_number() OVER (PARTITION BY election_id ORDER BY borda DESC, candidate_id) <= 3"""

WINNING_MARGIN_SQL = PRELUDE + """
, ordered AS (
  SELECT election_id, candidate_id, borda,
         row_number() OVER (PARTITION BY election_id ORDER BY borda DESC, candidate_id) AS r
  FROM rule_scores WHERE fmt IN ('soc', 'soi'))
SELECT w.election_id, w.candidate_id AS winner_id, CAST(w.borda AS BIGINT) AS winner_score,
       s.candidate_id AS runner_up_id, CAST(s.borda AS BIGINT) AS runner_up_score,
       CAST(w.borda - s.borda AS BIGINT) AS margin
FROM ordered w LEFT JOIN ordered s ON s.election_id = w.election_id AND s.r = 2 WHERE w.r = 1"""

WINNERS_ALL_RULES_SQL = PRELUDE + """
, long AS (
  SELECT election_id, candidate_id, name, fmt, rule, score FROM rule_scores
  UNPIVOT (score FOR rule IN (plurality, borda, anti_plurality, net_support, copeland, simpson)))
SELECT election_id, rule, w.c AS candidate_id, w.n AS name, CAST(w.s AS BIGINT) AS score
FROM (SELECT election_id, rule, arg_max({'c': candidate_id, 'n': name, 's': score}, (score, -candidate_id)) AS w
      FROM long WHERE fmt IN ('soc', 'soi') OR rule IN ('net_support', 'copeland', 'simpson')
      GROUP BY election_id, rule)"""

HEAD_TO_HEAD_MATRIX_SQL = PRELUDE + """
SELECT election_id, a, b, CAST(n_for AS BIGINT) AS n_for, CAST(n_against AS BIGINT) AS n_against,
       CAST(margin AS BIGINT) AS margin,
       CASE WHEN margin > 0 THEN 'win' WHEN margin < 0 THEN 'loss' ELSE 'tie' END AS outcome
FROM h2h"""

CONDORCET_WINNER_SQL = PRELUDE + """
SELECT c.election_id, c.candidate_id, c.name FROM vcand c
WHERE NOT EXISTS (SELECT 1 FROM h2h h WHERE h.election_id = c.election_id AND h.a = c.candidate_id AND h.margin <= 0)"""

CONDORCET_LOSER_SQL = PRELUDE + """
SELECT c.election_id, c.candidate_id, c.name FROM vcand c WHERE c.n >= 2
AND NOT EXISTS (SELECT 1 FROM h2h h WHERE h.election_id = c.election_id AND h.a = c.candidate_id AND h.margin >= 0)"""

PROFILE_SUMMARY_SQL = PRELUDE + """
SELECT s.election_id, CAST(s.n AS BIGINT) AS n_candidates,
       CAST((SELECT count(*) FROM vb WHERE vb.election_id = s.election_id) AS BIGINT) AS n_ballots,
       CAST(coalesce((SELECT sum(weight) FROM vb WHERE vb.election_id = s.election_id), 0) AS BIGINT) AS total_weight,
       CAST((SELECT count(DISTINCT ranking) FROM vb WHERE vb.election_id = s.election_id AND vb.weight > 0) AS BIGINT)
         AS distinct_orders
FROM scope s WHERE s.fmt IN ('soc', 'soi')"""

RANKED_SUPPORT_SQL = PRELUDE + """
SELECT c.election_id, c.candidate_id, CAST(coalesce(t.listed_weight, 0) AS BIGINT) AS listed_weight,
       CAST(coalesce(t.listed_ballots, 0) AS BIGINT) AS listed_ballots, coalesce(t.listed_ballots, 0) = 0 AS never_listed
FROM vcand c LEFT JOIN tallies t ON t.election_id = c.election_id AND t.candidate_id = c.candidate_id
WHERE c.fmt IN ('soc', 'soi')"""

COMPRESS_BALLOTS_SQL = PRELUDE + """
SELECT election_id, ranking, CAST(sum(weight) AS BIGINT) AS weight, count(*) AS n_ballots
FROM vb WHERE fmt IN ('soc', 'soi') GROUP BY election_id, ranking"""

POSITION_MATRIX_SQL = PRELUDE + """
SELECT election_id, candidate_id, CAST(pos AS BIGINT) AS pos, CAST(sum(weight) AS BIGINT) AS weight, count(*) AS n_ballots
FROM vpos WHERE fmt IN ('soc', 'soi') GROUP BY ALL"""

BALLOT_LENGTH_DISTRIBUTION_SQL = PRELUDE + """
SELECT election_id, CAST(len(ranking) AS BIGINT) AS k, count(*) AS n_ballots, CAST(sum(weight) AS BIGINT) AS weight
FROM vb WHERE fmt IN ('soc', 'soi') GROUP BY ALL"""

VALIDATE_CANDIDATES_SQL = r"""
WITH c AS (
  SELECT election_id, candidate_id, any_value(trim(name, ' ' || chr(9))) AS name
  FROM candidates GROUP BY election_id, candidate_id
), f AS (
  SELECT *, lower(upper(name)) AS folded FROM c
), shared AS (
  SELECT election_id, folded FROM f WHERE length(name) > 0 GROUP BY ALL HAVING count(*) > 1
)
SELECT f.election_id, f.candidate_id,
  CASE WHEN f.name IS NULL OR length(f.name) = 0 THEN 'missing_name'
       WHEN s.folded IS NOT NULL THEN 'duplicate_name'
       WHEN length(f.name) > 200 THEN 'long_name' END AS problem
FROM f LEFT JOIN shared s ON s.election_id = f.election_id AND s.folded = f.folded
WHERE f.name IS NULL OR length(f.name) = 0 OR s.folded IS NOT NULL OR length(f.name) > 200"""

ELECTION_INTEGRITY_REPORT_SQL = PRELUDE + """
, rows_per AS (SELECT election_id, count(*) AS ballot_rows, count(DISTINCT ballot_id) AS n_ballots FROM ballots GROUP BY ALL)
SELECT e.election_id, lower(trim(e.ballot_format)) AS format, e.n_declared,
       CAST(coalesce(nc.n, 0) AS BIGINT) AS n_candidates, e.n_declared <> coalesce(nc.n, 0) AS count_mismatch,
       CAST(coalesce(r.ballot_rows, 0) AS BIGINT) AS ballot_rows, CAST(coalesce(r.n_ballots, 0) AS BIGINT) AS n_ballots,
       CAST((SELECT count(*) FROM judged j WHERE j.election_id = e.election_id AND j.reason IS NULL) AS BIGINT) AS n_valid,
       CAST((SELECT count(*) FROM judged j WHERE j.election_id = e.election_id AND j.reason IS NOT NULL) AS BIGINT) AS n_rejected,
       CAST(coalesce(r.ballot_rows, 0) - coalesce(r.n_ballots, 0) AS BIGINT) AS n_redelivered,
       CAST((SELECT count(*) FROM judged j WHERE j.election_id = e.election_id AND j.received_at > e.closed_at) AS BIGINT) AS n_late
FROM elections e LEFT JOIN ncand nc USING (election_id) LEFT JOIN rows_per r USING (election_id)"""

LATE_BALLOT_REPORT_SQL = PRELUDE + """
SELECT j.election_id, count(*) AS n_late,
       CAST(coalesce(sum(CASE WHEN j.reason IS NULL THEN j.weight END), 0) AS BIGINT) AS late_weight,
       CAST(max((epoch_us(j.received_at) - epoch_us(j.closed_at)) // 1000000) AS BIGINT) AS max_delay_seconds,
       max(j.received_at) AS last_received_at
FROM judged j WHERE j.closed_at IS NOT NULL AND j.received_at > j.closed_at AND j.reason IS DISTINCT FROM 'unknown_election'
GROUP BY j.election_id"""

CERTIFIED_RESULTS_SQL = PRELUDE + r"""
, timely AS (
  SELECT vb.ballot_id, vb.election_id, vb.weight FROM vb JOIN el USING (election_id)
  WHERE vb.fmt IN ('soc', 'soi') AND vb.received_at <= el.closed_at
), totals AS (
  SELECT election_id, count(*) AS n_ballots, sum(weight) AS total_weight FROM timely GROUP BY election_id
), points AS (
  SELECT v.election_id, v.candidate_id, sum(v.weight * (v.k - v.pos)) AS score
  FROM vpos v JOIN timely USING (ballot_id) GROUP BY v.election_id, v.candidate_id
), best AS (
  SELECT * FROM points WHERE score > 0
  QUALIFY row_number() OVER (PARTITION BY election_id ORDER BY score DESC, candidate_id) = 1
)
SELECT s.election_id, coalesce(t.n_ballots, 0) AS n_ballots, coalesce(t.total_weight, 0) AS total_weight,
       b.candidate_id, b.score
FROM scope s LEFT JOIN totals t USING (election_id) LEFT JOIN best b USING (election_id)
WHERE s.fmt IN ('soc', 'soi')
"""

ORACLE_SQL = {
    "clean_ballots": CLEAN_BALLOTS_SQL,
    "ballot_positions": BALLOT_POSITIONS_SQL,
    "borda_complete": BORDA_COMPLETE_SQL,
    "borda_incomplete": BORDA_INCOMPLETE_SQL,
    "plurality_complete": PLURALITY_COMPLETE_SQL,
    "plurality_incomplete": PLURALITY_INCOMPLETE_SQL,
    "non_first_support": NON_FIRST_SUPPORT_SQL,
    "anti_plurality_complete": ANTI_PLURALITY_COMPLETE_SQL,
    "anti_plurality_incomplete": ANTI_PLURALITY_INCOMPLETE_SQL,
    "pairwise_ranked": PAIRWISE_RANKED_SQL,
    "pairwise_unranked": PAIRWISE_UNRANKED_SQL,
    "pairwise_support": PAIRWISE_SUPPORT_SQL,
    "pairwise_counts_graph": PAIRWISE_COUNTS_GRAPH_SQL,
    "pairwise_margins": PAIRWISE_MARGINS_SQL,
    "weak_dominance": WEAK_DOMINANCE_SQL,
    "strict_dominance": STRICT_DOMINANCE_SQL,
    "remove_scores": REMOVE_SCORES_SQL,
    "weak_dominance_scored": WEAK_DOMINANCE_SCORED_SQL,
    "strict_dominance_scored": STRICT_DOMINANCE_SCORED_SQL,
    "net_support": NET_SUPPORT_SQL,
    "degree_balance": DEGREE_BALANCE_SQL,
    "copeland": COPELAND_SQL,
    "simpson_scores": SIMPSON_SCORES_SQL,
    "simpson_scores_existing_edges": SIMPSON_SCORES_EXISTING_EDGES_SQL,
    "winner_from_scores": WINNER_FROM_SCORES_SQL,
    "winner_from_graph": WINNER_FROM_GRAPH_SQL,
    "simpson_winner": SIMPSON_WINNER_SQL,
    "copeland_winner": COPELAND_WINNER_SQL,
    "tied_winners": TIED_WINNERS_SQL,
    "standings": STANDINGS_SQL,
    "top_k_candidates": TOP_K_CANDIDATES_SQL,
    "winning_margin": WINNING_MARGIN_SQL,
    "winners_all_rules": WINNERS_ALL_RULES_SQL,
    "publish_results": WINNERS_ALL_RULES_SQL,
    "head_to_head_matrix": HEAD_TO_HEAD_MATRIX_SQL,
    "condorcet_winner": CONDORCET_WINNER_SQL,
    "condorcet_loser": CONDORCET_LOSER_SQL,
    "profile_summary": PROFILE_SUMMARY_SQL,
    "ranked_support": RANKED_SUPPORT_SQL,
    "compress_ballots": COMPRESS_BALLOTS_SQL,
    "position_matrix": POSITION_MATRIX_SQL,
    "ballot_length_distribution": BALLOT_LENGTH_DISTRIBUTION_SQL,
    "validate_candidates": VALIDATE_CANDIDATES_SQL,
    "election_integrity_report": ELECTION_INTEGRITY_REPORT_SQL,
    "late_ballot_report": LATE_BALLOT_REPORT_SQL,
    "streaming_ballot_ingest": CLEAN_BALLOTS_SQL,
    "certify_results": CERTIFIED_RESULTS_SQL,
}
