"""The results of ``typelens.plans.results`` stated once more in DuckDB SQL.

Each constant is a complete statement over the input tables registered as
views under their own names (``keypress_log``, ``capture_sessions``,
``layouts``, ``keymaps``, ``bigram_exports``). The tests run both engines on
the same tables and compare the rows, so the Spark plans are checked
against an independent, plain statement of what they compute. Results with
no fixed value (generated ids, estimates) have no statement here.
"""

from __future__ import annotations

# ---- enriched events --------------------------------------------------------------

# The 32 ASCII punctuation characters, as one SQL string literal.
_PUNCTUATION_SQL = "'!\"#$%&''()*+,-./:;<=>?@[\\]^_`{|}~'"

_KEY_CLASS = f"""
CASE
  WHEN length(nn) = 1 AND nn BETWEEN 'A' AND 'Z' THEN 'LETTER'
  WHEN length(nn) = 1 AND nn BETWEEN '0' AND '9' THEN 'NUMBER'
  WHEN length(nn) = 1 AND strpos({_PUNCTUATION_SQL}, nn) > 0 THEN 'SYMBOL'
  WHEN nn IN ('SHIFT', 'CTRL', 'ALT', 'TAB', 'LEFT WINDOWS', 'RIGHT WINDOWS') THEN 'MODIFIER'
  WHEN nn IN ('SPACE', 'BACKSPACE', 'DELETE', 'ENTER') THEN 'WHITESPACE'
  ELSE 'OTHERS'
END"""

# DuckDB maps ß to the capital sharp s; full Unicode case mapping gives SS.
_EVENTS_CTE = f"""
raw AS (
  SELECT session_file AS session, line_no, line,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS doc
  FROM keypress_log
),
parsed AS (
  SELECT session, line_no, line, doc IS NULL AS corrupt,
         CASE WHEN json_type(doc, '$.time') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN CAST(json_extract(doc, '$.time') AS DOUBLE) END AS time,
         CASE WHEN json_type(doc, '$.name') = 'VARCHAR'
              THEN json_extract_string(doc, '$.name') END AS name
  FROM raw
),
named AS (
  SELECT *, upper(replace(name, 'ß', 'SS')) AS nn FROM parsed
),
events AS (
  SELECT session, line_no, CAST(round(time * 1000000) AS BIGINT) AS event_us, name,
         nn AS normalized_name, {_KEY_CLASS} AS type, corrupt, time, line
  FROM named
)"""

_LINKED_CTE = _EVENTS_CTE + """,
linked AS (
  SELECT session, line_no, event_us, normalized_name, type,
         lead(event_us) OVER w AS following_us,
         lead(normalized_name) OVER w AS following_name,
         lead(type) OVER w AS following_type
  FROM events WHERE event_us IS NOT NULL
  WINDOW w AS (PARTITION BY session ORDER BY event_us, line_no)
),
pairs AS (
  SELECT session, event_us, following_us, following_us - event_us AS gap_us,
         normalized_name AS name, following_name, type, following_type
  FROM linked WHERE following_us - event_us < 1000000
)"""

_CLEANED_CTE = _EVENTS_CTE + """,
kept AS (
  SELECT * FROM events WHERE normalized_name IS NOT NULL AND normalized_name <> 'SHIFT'
),
clinked AS (
  SELECT session, event_us, normalized_name, type,
         lead(event_us) OVER w AS following_us,
         lead(normalized_name) OVER w AS following_name,
         lead(type) OVER w AS following_type
  FROM kept WHERE event_us IS NOT NULL
  WINDOW w AS (PARTITION BY session ORDER BY event_us, line_no)
),
cpairs AS (
  SELECT session, event_us, following_us, following_us - event_us AS gap_us,
         normalized_name AS name, following_name, type, following_type
  FROM clinked WHERE following_us - event_us < 1000000
),
ccounts AS (
  SELECT name, following_name, any_value(type) AS type,
         any_value(following_type) AS following_type, count(*) AS count
  FROM cpairs GROUP BY name, following_name
),
letters AS (
  SELECT name, following_name, count FROM ccounts
  WHERE type = 'LETTER' AND following_type = 'LETTER'
),
mirrored AS (
  SELECT lower(name) AS key1, lower(following_name) AS key2, count FROM letters
  UNION ALL
  SELECT lower(following_name) AS key1, lower(name) AS key2, count FROM letters
),
symcounts AS (
  SELECT key1, key2, CAST(sum(count) AS BIGINT) AS count FROM mirrored GROUP BY key1, key2
)"""

KEYPRESS_EVENTS = "WITH " + _EVENTS_CTE + """
SELECT session, line_no, event_us, name, normalized_name, type, corrupt FROM events"""

READ_KEYPRESS_LOG = "WITH " + _EVENTS_CTE + """
SELECT session, line_no, time, name, CASE WHEN corrupt THEN line END AS corrupt_record FROM events"""

READ_KEYPRESS_LOG_DROP_CORRUPT = "WITH " + _EVENTS_CTE + """
SELECT session, line_no, time, name FROM events WHERE NOT corrupt"""

WITH_SOURCE_FILE = "WITH " + _EVENTS_CTE + """
SELECT session, line_no, name FROM events"""

WITH_EVENT_TIME = "WITH " + _EVENTS_CTE + """
SELECT session, line_no, event_us FROM events"""

NORMALIZE_NAMES = "WITH " + _EVENTS_CTE + """
SELECT session, line_no, name, normalized_name FROM events"""

CLASSIFY_KEYS = "WITH " + _EVENTS_CTE + """
SELECT session, line_no, normalized_name, type FROM events"""

DROP_KEYS = "WITH " + _EVENTS_CTE + """
SELECT session, line_no, event_us, normalized_name, type FROM events
WHERE normalized_name IS NOT NULL AND normalized_name <> 'SHIFT'"""

NON_LETTER_EVENTS = "WITH " + _EVENTS_CTE + """
SELECT session, line_no, event_us, name, normalized_name, type FROM events WHERE type <> 'LETTER'"""

KEYPRESS_DEDUP = """
WITH keypress_log AS (SELECT DISTINCT session_file, line_no, line FROM main.keypress_log),
""" + _EVENTS_CTE + """
SELECT session, line_no, event_us, name, normalized_name, type, corrupt FROM events"""

KEYPRESS_BATCH_INGEST = "WITH " + _EVENTS_CTE + """
SELECT session, line_no, event_us, name, normalized_name, type FROM events WHERE NOT corrupt"""

# ---- key and pair counts ----------------------------------------------------------

TOTAL_KEYPRESSES = "SELECT count(*) AS n FROM keypress_log"

KEY_COUNTS = "WITH " + _EVENTS_CTE + """
SELECT normalized_name, any_value(type) AS type, count(*) AS count
FROM events GROUP BY normalized_name"""

ORDER_BY_COUNT = "WITH " + _EVENTS_CTE + """,
kc AS (SELECT normalized_name, any_value(type) AS type, count(*) AS count
       FROM events GROUP BY normalized_name)
SELECT normalized_name, type, count,
       CAST(row_number() OVER (ORDER BY count, normalized_name NULLS FIRST) AS INT) AS rank
FROM kc"""

NON_LETTER_COUNTS = "WITH " + _EVENTS_CTE + """,
kc AS (SELECT normalized_name, any_value(type) AS type, count(*) AS count
       FROM events GROUP BY normalized_name HAVING any_value(type) <> 'LETTER')
SELECT normalized_name, type, count,
       CAST(row_number() OVER (ORDER BY count, normalized_name NULLS FIRST) AS INT) AS rank
FROM kc"""

WITH_FOLLOWING_KEY = "WITH " + _LINKED_CTE + """,
untimed AS (
  SELECT session, line_no, event_us, normalized_name, type,
         CAST(NULL AS BIGINT) AS following_us, CAST(NULL AS VARCHAR) AS following_name,
         CAST(NULL AS VARCHAR) AS following_type
  FROM events WHERE event_us IS NULL
)
SELECT session, line_no, event_us, normalized_name, type, following_us, following_name,
       following_type, following_us - event_us AS gap_us FROM linked
UNION ALL
SELECT *, CAST(NULL AS BIGINT) AS gap_us FROM untimed"""

BIGRAMS = "WITH " + _LINKED_CTE + """
SELECT session, event_us, following_us, gap_us, name, following_name, type, following_type
FROM pairs"""

BIGRAM_COUNTS = "WITH " + _LINKED_CTE + """
SELECT name, following_name, any_value(type) AS type, any_value(following_type) AS following_type,
       count(*) AS count
FROM pairs GROUP BY name, following_name"""

CLEANED_BIGRAM_COUNTS = "WITH " + _CLEANED_CTE + """
SELECT name, following_name, type, following_type, count FROM ccounts"""

BIGRAM_FREQUENCY_REPORT = "WITH " + _LINKED_CTE + """,
bc AS (SELECT name, following_name, any_value(type) AS type,
              any_value(following_type) AS following_type, count(*) AS count
       FROM pairs GROUP BY name, following_name)
SELECT name, following_name, type, following_type, count,
       CAST(row_number() OVER (ORDER BY count, name NULLS FIRST, following_name NULLS FIRST) AS INT)
         AS rank
FROM bc"""

CLEANED_BIGRAM_FREQUENCY_REPORT = "WITH " + _CLEANED_CTE + """
SELECT name, following_name, type, following_type, count,
       CAST(row_number() OVER (ORDER BY count, name NULLS FIRST, following_name NULLS FIRST) AS INT)
         AS rank
FROM ccounts"""

WRITE_COUNTS_CSV = "WITH " + _CLEANED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count, name NULLS FIRST, following_name NULLS FIRST) AS INT)
         AS rank,
       to_json([name, following_name])::VARCHAR AS bigram, type, following_type, count
FROM ccounts"""

LETTER_BIGRAMS = "WITH " + _CLEANED_CTE + """
SELECT name, following_name, count FROM letters"""

MIRROR_PAIRS = "WITH " + _CLEANED_CTE + """
SELECT key1, key2, count FROM mirrored"""

SYMMETRIC_PAIR_COUNTS = "WITH " + _CLEANED_CTE + """
SELECT key1, key2, count FROM symcounts"""

# ---- sessions, typists, time ------------------------------------------------------------

TYPIST_KEY_COUNTS = "WITH " + _EVENTS_CTE + """
SELECT s.typist_id, e.normalized_name, any_value(e.type) AS type, count(*) AS count
FROM events e JOIN capture_sessions s ON e.session = s.session_file
WHERE s.typist_id IS NOT NULL
GROUP BY s.typist_id, e.normalized_name"""

TYPING_SPEED_PER_TYPIST = "WITH " + _LINKED_CTE + """
SELECT s.typist_id, count(*) AS n_pairs, sum(p.gap_us) / count(*) / 1000.0 AS mean_gap_ms
FROM pairs p JOIN capture_sessions s ON p.session = s.session_file
WHERE s.typist_id IS NOT NULL
GROUP BY s.typist_id"""

TOP_BIGRAMS_PER_TYPIST = "WITH " + _CLEANED_CTE + """,
tc AS (
  SELECT s.typist_id, p.name, p.following_name, count(*) AS count
  FROM cpairs p JOIN capture_sessions s ON p.session = s.session_file
  WHERE s.typist_id IS NOT NULL
  GROUP BY s.typist_id, p.name, p.following_name
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY typist_id
                               ORDER BY count DESC, name NULLS FIRST, following_name NULLS FIRST) AS rank
  FROM tc
)
SELECT typist_id, CAST(rank AS INT) AS rank, name, following_name, count FROM ranked WHERE rank <= 10"""

SESSION_SUMMARY = "WITH " + _LINKED_CTE + """,
ev AS (
  SELECT session, count(*) AS n_events, count(*) FILTER (WHERE corrupt) AS n_corrupt,
         min(event_us) AS first_us, max(event_us) AS last_us
  FROM events GROUP BY session
),
pr AS (SELECT session, count(*) AS n_pairs FROM pairs GROUP BY session),
listed AS (SELECT DISTINCT session_file AS session FROM capture_sessions),
allsessions AS (SELECT session FROM ev UNION SELECT session FROM listed)
SELECT a.session, coalesce(ev.n_events, 0) AS n_events, coalesce(ev.n_corrupt, 0) AS n_corrupt,
       ev.first_us, ev.last_us, coalesce(pr.n_pairs, 0) AS n_pairs,
       l.session IS NOT NULL AS listed
FROM allsessions a
LEFT JOIN ev ON ev.session = a.session
LEFT JOIN pr ON pr.session = a.session
LEFT JOIN listed l ON l.session = a.session"""

OUT_OF_ORDER_SESSIONS = "WITH " + _EVENTS_CTE + """,
steps AS (
  SELECT session, line_no, event_us,
         max(event_us) OVER (PARTITION BY session ORDER BY line_no
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM (SELECT DISTINCT session, line_no, event_us FROM events WHERE event_us IS NOT NULL)
)
SELECT session, count(*) AS n_back, max(prior_max - event_us) AS max_back_us
FROM steps WHERE prior_max > event_us GROUP BY session"""

HOURLY_KEYPRESS_ACTIVITY = "WITH " + _EVENTS_CTE + """
SELECT CAST(floor(event_us / 3600000000) AS BIGINT) * 3600000000 AS hour_us,
       count(*) AS n_events, count(DISTINCT session) AS n_sessions
FROM events WHERE event_us IS NOT NULL GROUP BY 1"""

MANIFEST_RECONCILIATION = """
WITH inlog AS (SELECT session_file AS session, count(*) AS n_lines FROM keypress_log GROUP BY 1),
listed AS (SELECT DISTINCT session_file AS session FROM capture_sessions)
SELECT session, 'unlisted_file' AS problem, n_lines FROM inlog
WHERE session NOT IN (SELECT session FROM listed)
UNION ALL
SELECT session, 'empty_session' AS problem, CAST(0 AS BIGINT) AS n_lines FROM listed
WHERE session NOT IN (SELECT session FROM inlog)"""

# ---- layouts ------------------------------------------------------------------------------

_LAYOUTS_CTE = """
lsplit AS (
  SELECT layout_id, key_rows, fingers,
         flatten(list_transform(key_rows, lambda r: string_split(r, ''))) AS labels
  FROM layouts
),
lstatus AS (
  SELECT layout_id, key_rows, fingers, labels,
    CASE
      WHEN key_rows IS NULL OR len(key_rows) = 0
           OR list_bool_or(list_transform(key_rows, lambda r: r IS NULL OR length(r) = 0)) THEN 'no_grid'
      WHEN len(list_distinct(list_transform(key_rows, lambda r: length(r)))) > 1 THEN 'ragged'
      WHEN len(list_distinct(labels)) < len(labels) THEN 'repeated_label'
      WHEN fingers IS NULL OR len(fingers) = 0 THEN 'no_fingers'
      WHEN list_bool_or(list_transform(fingers, lambda f: f IS NULL OR f.home_key IS NULL
             OR f.move_effort IS NULL OR f.press_effort IS NULL OR f.hand IS NULL
             OR f.hand NOT IN (0, 1)))
           OR len(list_distinct(list_transform(fingers, lambda f: f.home_key))) < len(fingers) THEN 'bad_finger'
      WHEN list_bool_or(list_transform(fingers, lambda f: NOT list_contains(labels, f.home_key)))
           THEN 'home_not_in_grid'
      ELSE 'ok'
    END AS status
  FROM lsplit
),
valid AS (
  SELECT layout_id, key_rows, fingers, len(key_rows) AS n_rows, length(key_rows[1]) AS width
  FROM lstatus WHERE status = 'ok'
),
lk AS (
  SELECT v.layout_id, CAST(r.r * v.width + c.c AS INT) AS pos, CAST(r.r AS INT) AS key_row,
         CAST(c.c AS INT) AS key_col, substring(v.key_rows[r.r + 1], c.c + 1, 1) AS key
  FROM valid v, range(v.n_rows) r(r), range(v.width) c(c)
),
fingers AS (
  SELECT layout_id, f.home_key AS home_key, f.move_effort AS move_effort,
         f.press_effort AS press_effort, f.hand AS hand
  FROM (SELECT layout_id, unnest(fingers) AS f FROM valid)
),
adj AS (
  SELECT a.layout_id, a.key AS key1, b.key AS key2
  FROM lk a JOIN lk b ON a.layout_id = b.layout_id
   AND ((b.key_row = a.key_row AND b.key_col = a.key_col + 1)
     OR (b.key_row = a.key_row + 1 AND b.key_col IN (a.key_col - 1, a.key_col, a.key_col + 1)))
),
kp AS (
  SELECT a.layout_id, a.pos AS pos1, b.pos AS pos2, a.key AS kp1, b.key AS kp2
  FROM lk a JOIN lk b ON a.layout_id = b.layout_id AND a.pos < b.pos
),
nearest AS (
  SELECT layout_id, pos, key, home_key, distance FROM (
    SELECT k.layout_id, k.pos, k.key, f.home_key,
           CAST(abs(k.key_row - h.key_row) + abs(k.key_col - h.key_col) AS INT) AS distance,
           row_number() OVER (PARTITION BY k.layout_id, k.pos
                              ORDER BY abs(k.key_row - h.key_row) + abs(k.key_col - h.key_col),
                                       f.home_key COLLATE "binary") AS rn
    FROM lk k JOIN fingers f ON k.layout_id = f.layout_id
    JOIN lk h ON h.layout_id = f.layout_id AND h.key = f.home_key
  ) WHERE rn = 1
),
costed AS (
  SELECT p.layout_id, p.pos1, p.pos2, p.kp1, p.kp2,
         n1.home_key AS home_finger1, n2.home_key AS home_finger2,
         n1.distance AS effort1, n2.distance AS effort2,
         f1.move_effort AS move1, f2.move_effort AS move2,
         f1.press_effort AS press1, f2.press_effort AS press2, f1.hand AS hand1, f2.hand AS hand2
  FROM kp p
  JOIN nearest n1 ON n1.layout_id = p.layout_id AND n1.pos = p.pos1
  JOIN nearest n2 ON n2.layout_id = p.layout_id AND n2.pos = p.pos2
  JOIN fingers f1 ON f1.layout_id = p.layout_id AND f1.home_key = n1.home_key
  JOIN fingers f2 ON f2.layout_id = p.layout_id AND f2.home_key = n2.home_key
),
scored AS (
  SELECT layout_id, pos1, pos2, kp1, kp2, effort1, effort2, home_finger1, home_finger2,
         CAST(move1 * effort1 + move2 * effort2 + press1 + press2
              + CASE WHEN hand1 <> hand2 THEN 1 ELSE 0 END AS INT) AS effort_score
  FROM costed
),
ranked AS (
  SELECT layout_id,
         CAST(row_number() OVER (PARTITION BY layout_id ORDER BY effort_score, pos1, pos2) AS INT) AS rank,
         pos1, pos2, kp1, kp2, effort1, effort2, home_finger1, home_finger2, effort_score
  FROM scored WHERE home_finger1 <> home_finger2
)"""

LOAD_LAYOUTS = "WITH " + _LAYOUTS_CTE + """
SELECT layout_id, status,
       CASE WHEN status = 'ok' THEN CAST(len(key_rows) * length(key_rows[1]) AS INT) END AS n_keys
FROM lstatus"""

LAYOUT_KEYS = "WITH " + _LAYOUTS_CTE + """
SELECT layout_id, pos, key_row, key_col, key FROM lk"""

LAYOUT_ADJACENCY = "WITH " + _LAYOUTS_CTE + """
SELECT layout_id, key1, key2 FROM adj"""

NODE_POSITIONS = "WITH " + _LAYOUTS_CTE + """
SELECT layout_id, key, key_col AS x, CAST(-key_row AS INT) AS y FROM lk"""

KEY_PAIRS = "WITH " + _LAYOUTS_CTE + """
SELECT layout_id, pos1, pos2, kp1, kp2 FROM kp"""

NEAREST_HOME_KEY = "WITH " + _LAYOUTS_CTE + """
SELECT layout_id, pos, key, home_key, distance FROM nearest"""

ATTACH_FINGER_COSTS = "WITH " + _LAYOUTS_CTE + """
SELECT * FROM costed"""

EFFORT_SCORES = "WITH " + _LAYOUTS_CTE + """
SELECT * FROM scored"""

DISTINCT_FINGER_COMBOS = "WITH " + _LAYOUTS_CTE + """
SELECT * FROM scored WHERE home_finger1 <> home_finger2"""

RANK_COMBOS = "WITH " + _LAYOUTS_CTE + """
SELECT * FROM ranked"""

WRITE_COMBOS_CSV = "WITH " + _LAYOUTS_CTE + """
SELECT layout_id, rank, kp1, kp2, effort1, effort2, home_finger1, home_finger2, effort_score
FROM ranked"""

_WEIGHTED_CTE = _CLEANED_CTE + "," + _LAYOUTS_CTE + """,
weighted AS (
  SELECT a.layout_id, a.key1, a.key2, s.count AS weight
  FROM adj a LEFT JOIN symcounts s ON s.key1 = a.key1 AND s.key2 = a.key2
),
heat AS (
  SELECT layout_id, key1, key2, weight,
         CASE WHEN weight IS NOT NULL
                   AND max(weight) OVER (PARTITION BY layout_id) <> min(weight) OVER (PARTITION BY layout_id)
              THEN CAST(weight - min(weight) OVER (PARTITION BY layout_id) AS DOUBLE)
                   / CAST(max(weight) OVER (PARTITION BY layout_id)
                          - min(weight) OVER (PARTITION BY layout_id) AS DOUBLE) END AS heat
  FROM weighted
)"""

WEIGHT_ADJACENCY = "WITH " + _WEIGHTED_CTE + """
SELECT layout_id, key1, key2, weight FROM weighted"""

WEIGHT_RANGE = "WITH " + _WEIGHTED_CTE + """
SELECT v.layout_id, min(w.weight) AS min_weight, max(w.weight) AS max_weight,
       count(w.weight) AS n_weighted
FROM valid v LEFT JOIN weighted w ON w.layout_id = v.layout_id
GROUP BY v.layout_id"""

EDGE_HEAT = "WITH " + _WEIGHTED_CTE + """
SELECT layout_id, key1, key2, weight, heat FROM heat"""

ADJACENCY_HEAT_MAP_JOB = EDGE_HEAT

LAYOUT_TYPED_ADJACENCY = "WITH " + _CLEANED_CTE + "," + _LAYOUTS_CTE + """,
typed AS (
  SELECT s.layout_id, p.name, p.following_name, count(*) AS count
  FROM cpairs p JOIN capture_sessions s ON p.session = s.session_file
  WHERE s.layout_id IS NOT NULL AND p.type = 'LETTER' AND p.following_type = 'LETTER'
  GROUP BY s.layout_id, p.name, p.following_name
),
sym AS (
  SELECT layout_id, key1, key2, CAST(sum(count) AS BIGINT) AS weight FROM (
    SELECT layout_id, lower(name) AS key1, lower(following_name) AS key2, count FROM typed
    UNION ALL
    SELECT layout_id, lower(following_name) AS key1, lower(name) AS key2, count FROM typed)
  GROUP BY layout_id, key1, key2
),
w AS (
  SELECT a.layout_id, a.key1, a.key2, s.weight FROM adj a
  LEFT JOIN sym s ON s.layout_id = a.layout_id AND s.key1 = a.key1 AND s.key2 = a.key2
)
SELECT layout_id, key1, key2, weight,
       CASE WHEN weight IS NOT NULL
                 AND max(weight) OVER (PARTITION BY layout_id) <> min(weight) OVER (PARTITION BY layout_id)
            THEN CAST(weight - min(weight) OVER (PARTITION BY layout_id) AS DOUBLE)
                 / CAST(max(weight) OVER (PARTITION BY layout_id)
                        - min(weight) OVER (PARTITION BY layout_id) AS DOUBLE) END AS heat
FROM w"""

# ---- exported bigram files -----------------------------------------------------------

# One list item: a quoted string with backslash escapes, or None / null.
_ITEM_RE = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|None|null"""
_PAIR_RE = r"^\s*\[\s*(" + _ITEM_RE + r")\s*,\s*(" + _ITEM_RE + r")\s*\]\s*$"


def _decode_item_sql(item: str) -> str:
    # Strip the quotes and undo backslash escapes of one matched item.
    body = f"substring({item}, 2, length({item}) - 2)"
    unescaped = f"regexp_replace({body}, '\\\\(.)', '\\1', 'g')"
    return f"CASE WHEN {item} IN ('None', 'null') THEN NULL ELSE {unescaped} END"


_EXPORTS_CTE = f"""
m AS (
  SELECT export_file, row_index, bigram, type, following_type, count,
         regexp_matches(bigram, '{_PAIR_RE.replace("'", "''")}') AS ok,
         regexp_extract(bigram, '{_PAIR_RE.replace("'", "''")}', 1) AS i1,
         regexp_extract(bigram, '{_PAIR_RE.replace("'", "''")}', 2) AS i2
  FROM bigram_exports
),
decoded AS (
  SELECT export_file, CASE WHEN ok THEN {_decode_item_sql('i1')} END AS name,
         CASE WHEN ok THEN {_decode_item_sql('i2')} END AS following_name,
         type, following_type, CAST(count AS BIGINT) AS count
  FROM m
),
bedges AS (
  SELECT export_file, lower(name) AS key1, lower(following_name) AS key2, count FROM decoded
  WHERE type = 'LETTER' AND following_type = 'LETTER' AND name IS NOT NULL
    AND following_name IS NOT NULL
),
perfile AS (
  SELECT export_file, key1, key2, CAST(sum(count) AS BIGINT) AS count FROM (
    SELECT export_file, key1, key2, count FROM bedges WHERE count IS NOT NULL
    UNION ALL
    SELECT export_file, key2 AS key1, key1 AS key2, count FROM bedges WHERE count IS NOT NULL)
  GROUP BY export_file, key1, key2
)"""

READ_BIGRAM_COUNTS = "WITH " + _EXPORTS_CTE + """
SELECT * FROM decoded"""

BIGRAM_EDGES = "WITH " + _EXPORTS_CTE + """
SELECT * FROM bedges"""

BIGRAM_EXPORT_IMPORT_JOB = "WITH " + _EXPORTS_CTE + """
SELECT * FROM perfile"""

EXPORTED_HEAT_MAP_JOB = "WITH " + _EXPORTS_CTE + "," + _LAYOUTS_CTE + """,
total AS (SELECT key1, key2, CAST(sum(count) AS BIGINT) AS count FROM perfile GROUP BY key1, key2),
w AS (
  SELECT a.layout_id, a.key1, a.key2, t.count AS weight FROM adj a
  LEFT JOIN total t ON t.key1 = a.key1 AND t.key2 = a.key2
)
SELECT layout_id, key1, key2, weight,
       CASE WHEN weight IS NOT NULL
                 AND max(weight) OVER (PARTITION BY layout_id) <> min(weight) OVER (PARTITION BY layout_id)
            THEN CAST(weight - min(weight) OVER (PARTITION BY layout_id) AS DOUBLE)
                 / CAST(max(weight) OVER (PARTITION BY layout_id)
                        - min(weight) OVER (PARTITION BY layout_id) AS DOUBLE) END AS heat
FROM w"""

# ---- keymaps ------------------------------------------------------------------------------

_KEYMAPS_CTE = _LAYOUTS_CTE + r""",
flat AS (
  SELECT keymap_id, layout_id,
         coalesce(regexp_replace(
           regexp_replace(text, '[ \t\r\f\v]*\n[ \t\r\f\v]*', '', 'g'),
           '^[ \t\r\f\v]+|[ \t\r\f\v]+$', '', 'g'), '') AS flat
  FROM keymaps
),
blocks AS (
  SELECT f.keymap_id, f.layout_id, f.flat,
         regexp_matches(f.flat, 'combos\s*\{.*\};\s*behaviors') AS has_block,
         regexp_extract(f.flat, 'combos\s*\{.*\};\s*behaviors', 0) AS block,
         s.status AS layout_status,
         CASE WHEN s.status = 'ok' THEN len(s.labels) END AS n_keys, s.labels
  FROM flat f LEFT JOIN lstatus s ON s.layout_id = f.layout_id
),
lists AS (
  SELECT *, regexp_extract_all(block, 'key-positions\s*=\s*<(.*?)>;', 1) AS pos_lists,
         regexp_extract_all(block, 'bindings\s*=\s*<(.*?)>;', 1) AS binds
  FROM blocks
),
items AS (
  SELECT l.keymap_id, l.layout_id, l.layout_status, l.n_keys, l.labels, true AS has_block,
         CAST(o.i AS INT) AS ordinal, l.pos_lists[o.i] AS raw_pos, l.binds[o.i] AS binding
  FROM lists l, range(1, greatest(len(l.pos_lists), len(l.binds)) + 1) o(i)
  WHERE l.has_block
  UNION ALL
  SELECT keymap_id, layout_id, layout_status, n_keys, labels, false, NULL, NULL, NULL
  FROM lists WHERE NOT has_block
),
split AS (
  SELECT *, CASE WHEN raw_pos IS NULL THEN NULL
                 WHEN trim(raw_pos, ' \t\r\f\v') = '' THEN CAST([] AS VARCHAR[])
                 ELSE regexp_split_to_array(trim(raw_pos, ' \t\r\f\v'), '[ \t\r\f\v]+') END AS positions
  FROM items
),
extracted AS (
  SELECT keymap_id, layout_id, ordinal, positions, binding, labels,
    CASE
      WHEN NOT has_block THEN 'no_combos_block'
      WHEN positions IS NULL OR binding IS NULL THEN 'unpaired'
      WHEN len(positions) <> 2 THEN 'bad_arity'
      WHEN layout_status IS NULL OR layout_status <> 'ok' THEN 'no_layout'
      WHEN NOT list_bool_and(list_transform(positions, lambda t: regexp_full_match(t, '[0-9]+')
                                            AND TRY_CAST(t AS DECIMAL(38, 0)) < n_keys))
        THEN 'bad_position'
      ELSE 'ok'
    END AS status
  FROM split
),
resolved AS (
  SELECT keymap_id, layout_id, ordinal,
         CAST(positions[1] AS INT) AS pos_a, CAST(positions[2] AS INT) AS pos_b,
         labels[CAST(positions[1] AS INT) + 1] AS key1, labels[CAST(positions[2] AS INT) + 1] AS key2,
         binding
  FROM extracted WHERE status = 'ok'
),
graph AS (
  SELECT keymap_id, any_value(layout_id) AS layout_id, key1, key2,
         arg_max(binding, ordinal) AS binding, count(*) AS n_bound,
         any_value(pos_a) AS pos_a, any_value(pos_b) AS pos_b
  FROM resolved GROUP BY keymap_id, key1, key2
)"""

READ_KEYMAPS = "WITH " + _KEYMAPS_CTE + """
SELECT keymap_id, layout_id, flat FROM flat"""

EXTRACT_COMBOS = "WITH " + _KEYMAPS_CTE + """
SELECT keymap_id, ordinal, positions, binding, status FROM extracted"""

RESOLVE_COMBO_KEYS = "WITH " + _KEYMAPS_CTE + """
SELECT keymap_id, layout_id, ordinal, key1, key2, binding FROM resolved"""

COMBO_GRAPH = "WITH " + _KEYMAPS_CTE + """
SELECT keymap_id, layout_id, key1, key2, binding, n_bound FROM graph"""

KEYMAP_COMBO_EXTRACTION_JOB = COMBO_GRAPH

KEYMAP_STATUS_SUMMARY = "WITH " + _KEYMAPS_CTE + """
SELECT keymap_id, status, count(*) AS n FROM extracted GROUP BY keymap_id, status"""

BOUND_COMBO_EFFORTS = "WITH " + _KEYMAPS_CTE + """
SELECT g.keymap_id, g.key1, g.key2, g.binding, s.effort_score, r.rank
FROM graph g
LEFT JOIN scored s ON s.layout_id = g.layout_id
  AND s.pos1 = least(g.pos_a, g.pos_b) AND s.pos2 = greatest(g.pos_a, g.pos_b)
LEFT JOIN ranked r ON r.layout_id = g.layout_id
  AND r.pos1 = least(g.pos_a, g.pos_b) AND r.pos2 = greatest(g.pos_a, g.pos_b)"""

UNBOUND_EASY_COMBOS = "WITH " + _KEYMAPS_CTE + """,
free AS (
  SELECT k.keymap_id, r.rank, r.kp1, r.kp2, r.effort_score
  FROM keymaps k JOIN ranked r ON r.layout_id = k.layout_id
  WHERE NOT EXISTS (
    SELECT 1 FROM graph g WHERE g.keymap_id = k.keymap_id
      AND ((g.key1 = r.kp1 AND g.key2 = r.kp2) OR (g.key1 = r.kp2 AND g.key2 = r.kp1)))
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY keymap_id ORDER BY rank) AS new_rank FROM free
)
SELECT keymap_id, CAST(new_rank AS INT) AS new_rank, kp1, kp2, effort_score, rank
FROM numbered WHERE new_rank <= 10"""

ADJACENT_BOUND_COMBOS = "WITH " + _KEYMAPS_CTE + """
SELECT g.keymap_id, g.layout_id, g.key1, g.key2, g.binding
FROM graph g
WHERE EXISTS (SELECT 1 FROM adj a WHERE a.layout_id = g.layout_id
              AND ((a.key1 = g.key1 AND a.key2 = g.key2) OR (a.key1 = g.key2 AND a.key2 = g.key1)))"""

# ---- jobs and streams whose result equals another's ----------------------------------------

KEY_FREQUENCY_REPORT = ORDER_BY_COUNT
INCREMENTAL_KEY_COUNTS_MERGE = KEY_COUNTS
COMBO_RANKING_JOB = RANK_COMBOS
KEYPRESS_STREAM_INGEST = READ_KEYPRESS_LOG
STREAM_KEY_COUNTS = KEY_COUNTS
STREAM_HOURLY_ACTIVITY = HOURLY_KEYPRESS_ACTIVITY
STREAM_CLEANED_BIGRAM_COUNTS = CLEANED_BIGRAM_COUNTS

STREAM_CORRUPT_QUARANTINE = "WITH " + _EVENTS_CTE + """
SELECT session, line_no, line FROM events WHERE corrupt"""

TYPED_COMBO_EFFORT = "WITH " + _CLEANED_CTE + "," + _LAYOUTS_CTE + """,
typed AS (
  SELECT s.layout_id, p.name, p.following_name, count(*) AS n
  FROM cpairs p JOIN capture_sessions s ON p.session = s.session_file
  WHERE s.layout_id IS NOT NULL AND p.type = 'LETTER' AND p.following_type = 'LETTER'
  GROUP BY s.layout_id, p.name, p.following_name
),
placed AS (
  SELECT t.layout_id, least(a.pos, b.pos) AS pos1, greatest(a.pos, b.pos) AS pos2, t.n
  FROM typed t
  JOIN lk a ON a.layout_id = t.layout_id AND a.key = lower(t.name)
  JOIN lk b ON b.layout_id = t.layout_id AND b.key = lower(t.following_name)
  WHERE a.pos <> b.pos
),
summed AS (
  SELECT layout_id, pos1, pos2, CAST(sum(n) AS BIGINT) AS typed FROM placed GROUP BY 1, 2, 3
)
SELECT s.layout_id, s.pos1, s.pos2, c.kp1, c.kp2, c.effort_score, s.typed,
       CAST(c.effort_score * s.typed AS BIGINT) AS effort_load
FROM summed s JOIN scored c ON c.layout_id = s.layout_id AND c.pos1 = s.pos1 AND c.pos2 = s.pos2"""

LAYOUT_FINGER_LOAD = "WITH " + _EVENTS_CTE + "," + _LAYOUTS_CTE + """,
typed AS (
  SELECT s.layout_id, lower(e.normalized_name) AS key, count(*) AS n
  FROM events e JOIN capture_sessions s ON e.session = s.session_file
  WHERE s.layout_id IS NOT NULL AND e.normalized_name IS NOT NULL
  GROUP BY 1, 2
),
loads AS (
  SELECT t.layout_id, n.home_key, CAST(sum(t.n) AS BIGINT) AS presses
  FROM typed t JOIN nearest n ON n.layout_id = t.layout_id AND n.key = t.key
  GROUP BY 1, 2
)
SELECT l.layout_id, l.home_key, f.hand, l.presses,
       l.presses / sum(l.presses) OVER (PARTITION BY l.layout_id) AS share
FROM loads l JOIN fingers f ON f.layout_id = l.layout_id AND f.home_key = l.home_key"""

SESSION_TYPING_BURSTS = "WITH " + _EVENTS_CTE + """,
steps AS (
  SELECT session, line_no, event_us,
         CASE WHEN event_us - lag(event_us) OVER w < 1000000 THEN 0 ELSE 1 END AS opens
  FROM events WHERE event_us IS NOT NULL
  WINDOW w AS (PARTITION BY session ORDER BY event_us, line_no)
),
numbered AS (
  SELECT session, event_us,
         sum(opens) OVER (PARTITION BY session ORDER BY event_us, line_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
  FROM steps
),
bursts AS (
  SELECT s.typist_id, count(*) AS presses, max(n.event_us) - min(n.event_us) AS span_us
  FROM numbered n JOIN capture_sessions s ON n.session = s.session_file
  WHERE s.typist_id IS NOT NULL
  GROUP BY s.typist_id, n.session, n.burst
),
agg AS (
  SELECT typist_id,
         count(*) FILTER (WHERE presses >= 2) AS n_bursts,
         coalesce(sum(presses) FILTER (WHERE presses >= 2), 0) AS burst_presses,
         count(*) FILTER (WHERE presses = 1) AS lone_presses,
         quantile_disc(presses, 0.5) FILTER (WHERE presses >= 2) AS median_burst_presses,
         max(presses) FILTER (WHERE presses >= 2) AS max_burst_presses,
         sum(span_us) FILTER (WHERE presses >= 2) AS span_us
  FROM bursts GROUP BY typist_id
)
SELECT typist_id, n_bursts, CAST(burst_presses AS BIGINT) AS burst_presses, lone_presses,
       CASE WHEN n_bursts > 0 THEN burst_presses / n_bursts END AS mean_burst_presses,
       CAST(median_burst_presses AS BIGINT) AS median_burst_presses,
       CAST(max_burst_presses AS BIGINT) AS max_burst_presses,
       CASE WHEN n_bursts > 0 THEN span_us / 1000000.0 / n_bursts END AS mean_burst_seconds,
       CASE WHEN span_us > 0 THEN (burst_presses - n_bursts) / (span_us / 1000000.0) END
         AS presses_per_second
FROM agg"""

# ---- several keys in a row -----------------------------------------------------------------

KEY_CONFUSIONS = "WITH " + _EVENTS_CTE + """,
once AS (
  SELECT DISTINCT session, line_no, event_us, normalized_name AS name FROM events
  WHERE event_us IS NOT NULL AND normalized_name IS NOT NULL AND normalized_name <> 'SHIFT'
),
triples AS (
  SELECT name AS typed, lead(name) OVER w AS erased, lead(name, 2) OVER w AS intended,
         lead(event_us) OVER w - event_us AS gap1, lead(event_us, 2) OVER w - lead(event_us) OVER w AS gap2
  FROM once WINDOW w AS (PARTITION BY session ORDER BY event_us, line_no)
)
SELECT typed, intended, count(*) AS count FROM triples
WHERE erased = 'BACKSPACE' AND typed <> 'BACKSPACE' AND intended <> 'BACKSPACE' AND typed <> intended
  AND gap1 < 1000000 AND gap2 < 1000000
GROUP BY typed, intended"""

# ---- the typist's own day -----------------------------------------------------------------

TYPIST_LOCAL_HOURS = "WITH " + _EVENTS_CTE + r""",
zones AS (
  SELECT session_file AS session, typist_id,
         regexp_extract(session_file, '([+-])(\d\d)\.(\d\d)\.json$', ['sign', 'h', 'm']) AS z
  FROM capture_sessions
  WHERE typist_id IS NOT NULL AND regexp_matches(session_file, '[+-]\d\d\.\d\d\.json$')
),
local AS (
  SELECT typist_id, epoch_us(make_timestamp(e.event_us)) // 1000000
         + CASE z.sign WHEN '-' THEN -60 ELSE 60 END * (60 * z.h::INT + z.m::INT) AS second
  FROM events e JOIN zones USING (session) WHERE e.event_us IS NOT NULL
)
SELECT typist_id, CAST(second % 86400 // 3600 AS INT) AS local_hour, count(*) AS n_events,
       count(DISTINCT second // 86400) AS n_days
FROM local GROUP BY 1, 2"""

# ---- layouts compared by the typing of the whole log ------------------------------------------

_TYPED_CTE = _CLEANED_CTE + "," + _LAYOUTS_CTE + """,
costs AS (
  SELECT n.layout_id, n.pos, n.key, n.home_key, f.hand, f.move_effort * n.distance + f.press_effort AS cost
  FROM nearest n JOIN fingers f ON f.layout_id = n.layout_id AND f.home_key = n.home_key
),
typed AS (
  SELECT * FROM (SELECT *, upper(replace(key, 'ß', 'SS')) AS name FROM costs)
  QUALIFY row_number() OVER (PARTITION BY layout_id, name ORDER BY pos) = 1
),
kc AS (
  SELECT normalized_name AS name, any_value(type) AS type, count(*) AS count FROM events GROUP BY 1
),
tpairs AS (
  SELECT a.layout_id, a.pos AS pos_a, b.pos AS pos_b, a.name <> b.name AS differ,
         a.home_key = b.home_key AS same_finger, a.hand <> b.hand AS hand_switch, c.count
  FROM ccounts c JOIN typed a ON a.name = c.name JOIN typed b ON b.name = c.following_name AND b.layout_id = a.layout_id
)"""

LAYOUT_SCORECARD_JOB = "WITH " + _TYPED_CTE + """,
presses AS (
  SELECT layout_id, sum(count) AS n, sum(count * cost) / sum(count) AS mean_effort
  FROM kc JOIN typed USING (name) GROUP BY layout_id
),
moves AS (
  SELECT layout_id, sum(count) AS n, sum(count) FILTER (WHERE differ AND same_finger) AS same,
         sum(count) FILTER (WHERE hand_switch) AS switches
  FROM tpairs GROUP BY layout_id
)
SELECT v.layout_id, CAST(coalesce(p.n, 0) AS BIGINT) AS n_typed, p.mean_effort,
       CAST(coalesce(m.n, 0) AS BIGINT) AS n_pairs, CAST(coalesce(m.same, 0) AS BIGINT) AS n_same_finger,
       CAST(coalesce(m.switches, 0) AS BIGINT) AS n_hand_switch
FROM valid v LEFT JOIN presses p USING (layout_id) LEFT JOIN moves m USING (layout_id)"""

COMBO_ASSIGNMENT_JOB = "WITH " + _TYPED_CTE + """,
lacking AS (
  SELECT v.layout_id, k.name, k.count,
         row_number() OVER (PARTITION BY v.layout_id ORDER BY k.count DESC, k.name) AS rank
  FROM valid v, kc k
  WHERE k.type <> 'LETTER' AND k.name IS NOT NULL AND k.name NOT IN ('SPACE', 'SHIFT')
    AND NOT EXISTS (SELECT 1 FROM typed t WHERE t.layout_id = v.layout_id AND t.name = k.name)
)
SELECT layout_id, rank, l.name AS normalized_name, l.count, r.kp1, r.kp2, r.effort_score
FROM lacking l JOIN ranked r USING (layout_id, rank)"""

# Scores every pair anew after each swap.
BEST_KEY_SWAPS = "WITH " + _TYPED_CTE + """,
effort AS (
  SELECT a.layout_id, a.pos AS pos_a, b.pos AS pos_b, a.cost + b.cost + CAST(a.hand <> b.hand AS INT) AS effort
  FROM costs a JOIN costs b USING (layout_id)
),
total AS (
  SELECT layout_id, sum(count * effort) AS total FROM tpairs JOIN effort USING (layout_id, pos_a, pos_b) GROUP BY layout_id
),
moved AS (
  SELECT k.layout_id, k.pos1, k.pos2, t.count,
         CASE t.pos_a WHEN k.pos1 THEN k.pos2 WHEN k.pos2 THEN k.pos1 ELSE t.pos_a END AS pos_a,
         CASE t.pos_b WHEN k.pos1 THEN k.pos2 WHEN k.pos2 THEN k.pos1 ELSE t.pos_b END AS pos_b
  FROM kp k JOIN tpairs t USING (layout_id)
),
after AS (
  SELECT layout_id, pos1, pos2, sum(count * effort) AS total
  FROM moved JOIN effort USING (layout_id, pos_a, pos_b) GROUP BY layout_id, pos1, pos2
),
changes AS (
  SELECT layout_id, k.pos1, k.pos2, k.kp1, k.kp2,
         CAST(coalesce(a.total, 0) - coalesce(t.total, 0) AS BIGINT) AS effort_change
  FROM kp k LEFT JOIN after a USING (layout_id, pos1, pos2) LEFT JOIN total t USING (layout_id)
)
SELECT *, CAST(row_number() OVER (PARTITION BY layout_id ORDER BY effort_change, pos1, pos2) AS INT) AS rank FROM changes"""

COMBO_MISFIRE_JOB = "WITH " + _CLEANED_CTE + "," + _KEYMAPS_CTE + """,
used AS (
  SELECT s.keymap_id, p.name, p.following_name, p.gap_us
  FROM cpairs p JOIN capture_sessions s ON s.session_file = p.session WHERE s.keymap_id IS NOT NULL
),
edges AS (
  SELECT keymap_id, key1, key2, binding, upper(replace(key1, 'ß', 'SS')) AS n1, upper(replace(key2, 'ß', 'SS')) AS n2 FROM graph
)
SELECT e.keymap_id, e.key1, e.key2, e.binding, count(u.gap_us) AS n_pairs,
       count(u.gap_us) FILTER (WHERE u.gap_us < 50000) AS n_misfires
FROM edges e LEFT JOIN used u ON u.keymap_id = e.keymap_id
  AND ((u.name = e.n1 AND u.following_name = e.n2) OR (u.name = e.n2 AND u.following_name = e.n1))
GROUP BY ALL"""

WRITE_KEY_COUNTS_CSV = "WITH " + _EVENTS_CTE + """
SELECT row_number() OVER (ORDER BY count, normalized_name NULLS FIRST) - 1 AS row_index, normalized_name, type, count
FROM (SELECT normalized_name, any_value(type) AS type, count(*) AS count FROM events GROUP BY normalized_name)"""
