"""Independent SQL statements of what the main queries return.

Each constant is plain SQL over the project's tables (registered as views
under their own names) and states a query's result directly, without the
plan rewrites the Spark operators use: the card mart ranks every candidate
with a window after the catalog lookup, the commander mart groups by all nine
descriptive columns and counts distinct names.  The test suite runs them with
an embedded SQL engine and compares the Spark results as multisets.
"""

# The catalog: distinct Commander-legal paper rows, 36 loader fields plus the
# commander flag.
CATALOG_CTE = """
catalog AS (
  SELECT DISTINCT oracle_id, name, id AS scryfall_id, lang, released_at, uri, scryfall_uri,
         mana_cost, cmc, type_line, oracle_text, power, toughness, reserved, game_changer,
         foil, nonfoil, oversized, promo, reprint, variation, set_id, "set", set_name,
         set_type, set_uri, set_search_uri, scryfall_set_uri, rulings_uri,
         prints_search_uri, collector_number, digital, rarity, artist, story_spotlight,
         edhrec_rank, card_details
  FROM bulk_cards
  WHERE legalities['commander'] = 'legal' AND list_contains(games, 'paper')
),
stg_oracle_cards AS (
  SELECT oracle_id, name, mana_cost, cmc, type_line, oracle_text, power, toughness, rarity,
         "set" AS set_code, set_name, set_type, released_at, artist, edhrec_rank, reserved,
         game_changer
  FROM catalog
)"""

# The twelve sections: payload field, normalised header, tag, priority.
SECTIONS_CTE = """
sections(list_field, header, tag, list_priority) AS (
  VALUES ('high_synergy_cards', 'high_synergy_cards', 'high_synergy', 1),
         ('top_cards', 'top_cards', 'top_cards', 2),
         ('top_creatures', 'creatures', 'creature', 3),
         ('top_instants', 'instants', 'instant', 4),
         ('top_sorceries', 'sorceries', 'sorcery', 5),
         ('top_enchantments', 'enchantments', 'enchantment', 6),
         ('top_artifacts', 'utility_artifacts', 'utility_artifact', 7),
         ('top_mana_artifacts', 'mana_artifacts', 'mana_artifact', 8),
         ('top_planeswalkers', 'planeswalkers', 'planeswalker', 9),
         ('top_utility_lands', 'utility_lands', 'utility_land', 10),
         ('top_lands', 'lands', 'land', 11),
         ('new_cards', 'new_cards', 'new_card', 12)
),
tagged_list_rows AS (
  SELECT e._dlt_parent_id AS parent_id, e.name AS card_name, e.sanitized AS card_slug,
         e.num_decks, e.potential_decks, e.synergy AS synergy_score, e.cmc, e.type_line,
         s.tag AS recommendation_type, s.list_priority, e._dlt_list_idx AS list_idx
  FROM commander_list_entries e
  JOIN sections s
    ON e.list_field = s.list_field
   AND replace(lower(e.section_header), ' ', '_') = s.header
),
recs AS (
  SELECT c.oracle_id AS commander_oracle_id, c.name AS commander_name, t.card_name,
         t.card_slug, t.num_decks, t.potential_decks,
         CASE WHEN t.potential_decks > 0 AND t.num_decks IS NOT NULL
              THEN round(t.num_decks::DOUBLE / t.potential_decks, 4) + 0.0 END
           AS inclusion_rate,
         t.synergy_score, t.cmc, t.type_line, t.recommendation_type, t.list_priority,
         t.list_idx
  FROM tagged_list_rows t
  JOIN commanders c ON c._dlt_id = t.parent_id
)"""

STG_ORACLE_CARDS_SQL = f"WITH {CATALOG_CTE.strip()} SELECT * FROM stg_oracle_cards"

TAGGED_LIST_ROWS_SQL = f"WITH {SECTIONS_CTE.strip()} SELECT * FROM tagged_list_rows"

COMMANDER_CARD_RECS_SQL = f"""WITH {SECTIONS_CTE.strip()}
SELECT commander_oracle_id, commander_name, card_name, card_slug, num_decks, potential_decks,
       inclusion_rate, synergy_score, cmc, type_line, recommendation_type
FROM recs"""

STG_COMMANDERS_SQL = f"""WITH {CATALOG_CTE.strip()}
SELECT c.oracle_id, c.name, c._dlt_id, k.mana_cost, k.cmc, k.type_line, k.oracle_text,
       k.power, k.toughness, k.rarity, k.set_code, k.set_name, k.edhrec_rank
FROM commanders c LEFT JOIN stg_oracle_cards k ON k.oracle_id = c.oracle_id"""

CARD_NAME_LOOKUP_SQL = f"""WITH {CATALOG_CTE.strip()}, {SECTIONS_CTE.strip()}
SELECT r.commander_oracle_id, r.card_name, r.recommendation_type,
       k.oracle_id AS catalog_oracle_id, k.mana_cost, k.oracle_text, k.rarity
FROM recs r LEFT JOIN stg_oracle_cards k ON k.name = r.card_name"""

RANK_CARDS_BY_SYNERGY_SQL = f"""WITH {SECTIONS_CTE.strip()}
SELECT commander_oracle_id, card_name, recommendation_type, synergy_score, list_idx,
       row_number() OVER (PARTITION BY commander_oracle_id, card_name
                          ORDER BY synergy_score DESC NULLS LAST, list_priority, list_idx)
         AS rn
FROM recs"""

# Every (list row, catalog row with that exact name) candidate, best one kept.
CARD_RECOMMENDATIONS_SQL = f"""WITH {CATALOG_CTE.strip()}, {SECTIONS_CTE.strip()},
candidates AS (
  SELECT r.*, k.oracle_id AS k_oracle_id, k.mana_cost, k.oracle_text, k.rarity
  FROM recs r LEFT JOIN stg_oracle_cards k ON k.name = r.card_name
),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY commander_oracle_id, card_name
           ORDER BY synergy_score DESC NULLS LAST, list_priority, list_idx,
                    k_oracle_id NULLS LAST) AS rn
  FROM candidates
)
SELECT commander_oracle_id, commander_name, card_name, card_slug, mana_cost, oracle_text,
       rarity, cmc, type_line, inclusion_rate, synergy_score, recommendation_type, num_decks,
       potential_decks
FROM ranked WHERE rn = 1
ORDER BY commander_oracle_id, synergy_score DESC NULLS LAST"""

# Nine descriptive columns per commander, counts over every list row.
COMMANDER_RECOMMENDATIONS_SQL = f"""WITH {CATALOG_CTE.strip()}, {SECTIONS_CTE.strip()},
stg_commanders AS (
  SELECT c.oracle_id, c.name, k.mana_cost, k.cmc, k.type_line, k.oracle_text, k.rarity,
         k.set_name, k.edhrec_rank
  FROM commanders c LEFT JOIN stg_oracle_cards k ON k.oracle_id = c.oracle_id
),
groups AS (
  SELECT DISTINCT oracle_id, name AS commander_name, mana_cost, cmc, type_line, oracle_text,
         rarity, edhrec_rank, set_name
  FROM stg_commanders
)
SELECT g.oracle_id, g.commander_name, g.mana_cost, g.cmc, g.type_line, g.oracle_text,
       g.rarity, g.edhrec_rank, g.set_name,
       count(DISTINCT r.card_name) AS num_recommended_cards,
       count(DISTINCT CASE WHEN r.recommendation_type = 'high_synergy' THEN r.card_name END)
         AS num_high_synergy_cards,
       round(avg(r.synergy_score), 4) + 0.0 AS avg_synergy_score
FROM groups g LEFT JOIN recs r ON r.commander_oracle_id = g.oracle_id
GROUP BY ALL
ORDER BY g.edhrec_rank NULLS LAST"""

# --- catalog checks -------------------------------------------------------

PROJECT_CARDS_SQL = """
SELECT oracle_id, name, id AS scryfall_id, lang, released_at, uri, scryfall_uri, mana_cost, cmc,
       type_line, oracle_text, power, toughness, reserved, game_changer, foil, nonfoil,
       oversized, promo, reprint, variation, set_id, "set", set_name, set_type, set_uri,
       set_search_uri, scryfall_set_uri, rulings_uri, prints_search_uri, collector_number,
       digital, rarity, artist, story_spotlight, edhrec_rank
FROM bulk_cards"""

FILTER_LEGAL_SQL = """
SELECT id, oracle_id, name FROM bulk_cards WHERE legalities['commander'] = 'legal'"""

FILTER_PAPER_SQL = """
SELECT id, oracle_id, name FROM bulk_cards WHERE list_contains(games, 'paper')"""

FILTER_COMMANDERS_SQL = f"""WITH {CATALOG_CTE.strip()}
SELECT oracle_id, scryfall_id, name FROM catalog WHERE card_details.commander"""

VALIDATE_BULK_CARDS_SQL = """
WITH d AS (SELECT DISTINCT id, oracle_id, name, legalities, games FROM bulk_cards),
checked AS (
  SELECT id, oracle_id, name,
         list_filter([CASE WHEN legalities IS NULL THEN 'legalities_null' END,
                      CASE WHEN games IS NULL AND legalities['commander'] = 'legal'
                           THEN 'games_null' END,
                      CASE WHEN oracle_id IS NULL THEN 'oracle_id_null' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM d
)
SELECT * FROM checked WHERE len(reasons) > 0"""

REPEATED_BULK_ROWS_SQL = """
SELECT id, oracle_id, name, count(*) AS copies
FROM bulk_cards GROUP BY ALL HAVING count(*) > 1"""

CATALOG_KEY_CHECK_SQL = f"""WITH {CATALOG_CTE.strip()}
SELECT oracle_id, count(*) AS n FROM catalog GROUP BY oracle_id
HAVING oracle_id IS NULL OR count(*) > 1"""

CATALOG_NAME_COLLISIONS_SQL = f"""WITH {CATALOG_CTE.strip()}
SELECT name, list_sort(list(DISTINCT oracle_id) FILTER (WHERE oracle_id IS NOT NULL))
         AS oracle_ids,
       count(*) AS rows
FROM catalog WHERE name IS NOT NULL GROUP BY name
HAVING count(DISTINCT oracle_id) >= 2"""

COMMANDER_KEY_CHECK_SQL = """
SELECT oracle_id, count(*) AS n, list_sort(list(DISTINCT _dlt_id)) AS row_ids
FROM commanders GROUP BY oracle_id HAVING count(*) > 1"""

STALE_COMMANDERS_SQL = f"""WITH {CATALOG_CTE.strip()}
SELECT DISTINCT oracle_id, name, _dlt_id FROM commanders c
WHERE NOT EXISTS (SELECT 1 FROM catalog k WHERE k.oracle_id = c.oracle_id)"""

UNENRICHED_COMMANDERS_SQL = f"""WITH {CATALOG_CTE.strip()}
SELECT oracle_id, scryfall_id, name FROM catalog k
WHERE card_details.commander
  AND (oracle_id IS NULL
       OR NOT EXISTS (SELECT 1 FROM commanders c WHERE c.oracle_id = k.oracle_id))"""

# --- list checks ----------------------------------------------------------

NORMALIZE_SECTION_HEADERS_SQL = f"""WITH {SECTIONS_CTE.strip()}
SELECT e.list_field, e.section_header,
       'commanders__' || e.list_field || '__' || replace(lower(e.section_header), ' ', '_')
         AS child_table,
       any_value(s.tag) AS recommendation_type, count(*) AS rows
FROM commander_list_entries e
LEFT JOIN sections s ON e.list_field = s.list_field
                    AND replace(lower(e.section_header), ' ', '_') = s.header
GROUP BY e.list_field, e.section_header"""

HEADER_NAME_COLLISIONS_SQL = """
SELECT 'commanders__' || list_field || '__' || replace(lower(section_header), ' ', '_')
         AS child_table,
       list_sort(list(DISTINCT section_header)) AS headers
FROM commander_list_entries GROUP BY 1 HAVING count(DISTINCT section_header) >= 2"""

LIST_ROW_COUNTS_SQL = f"""WITH {SECTIONS_CTE.strip()}
SELECT 'commanders__' || s.list_field || '__' || s.header AS child_table,
       count(t.list_priority) AS n
FROM sections s LEFT JOIN tagged_list_rows t ON t.list_priority = s.list_priority
GROUP BY 1"""

LIST_ROW_ID_CHECK_SQL = """
SELECT _dlt_id, count(*) AS n FROM commander_list_entries GROUP BY 1 HAVING count(*) > 1"""

PREVIEW_CHILD_ROWS_SQL = f"""WITH {SECTIONS_CTE.strip()},
ranked AS (
  SELECT 'commanders__' || s.list_field || '__' || s.header AS child_table, e._dlt_id,
         e._dlt_parent_id, e._dlt_list_idx, e.name, e.num_decks, e.synergy,
         row_number() OVER (PARTITION BY s.list_priority
                            ORDER BY e._dlt_parent_id, e._dlt_list_idx, e._dlt_id) AS rn
  FROM commander_list_entries e
  JOIN sections s ON e.list_field = s.list_field
                 AND replace(lower(e.section_header), ' ', '_') = s.header
)
SELECT child_table, _dlt_id, _dlt_parent_id, _dlt_list_idx, name, num_decks, synergy
FROM ranked WHERE rn <= 5"""

ORPHAN_LIST_ROWS_SQL = """
SELECT _dlt_id, _dlt_parent_id, list_field, section_header, name
FROM commander_list_entries e
WHERE NOT EXISTS (SELECT 1 FROM commanders c WHERE c._dlt_id = e._dlt_parent_id)"""

COMMANDERS_WITHOUT_LISTS_SQL = f"""WITH {SECTIONS_CTE.strip()}
SELECT oracle_id, name, _dlt_id FROM commanders c
WHERE NOT EXISTS (SELECT 1 FROM tagged_list_rows t WHERE t.parent_id = c._dlt_id)"""

MISSING_LISTS_REPORT_SQL = f"""WITH {SECTIONS_CTE.strip()},
cmd AS (SELECT DISTINCT _dlt_id, oracle_id, name FROM commanders),
missing AS (
  SELECT c._dlt_id, c.oracle_id, c.name,
         list(s.tag ORDER BY s.list_priority) AS missing
  FROM cmd c, sections s
  WHERE NOT EXISTS (SELECT 1 FROM tagged_list_rows t
                    WHERE t.parent_id = c._dlt_id AND t.list_priority = s.list_priority)
  GROUP BY ALL
)
SELECT * FROM missing"""

MULTI_LIST_CARDS_SQL = f"""WITH {SECTIONS_CTE.strip()},
per AS (SELECT DISTINCT commander_oracle_id, card_name, list_priority, recommendation_type
        FROM recs WHERE card_name IS NOT NULL)
SELECT commander_oracle_id, card_name, list(recommendation_type ORDER BY list_priority)
         AS lists,
       CAST(count(*) AS INTEGER) AS n_lists
FROM per GROUP BY ALL HAVING count(*) >= 2"""

RATE_ANOMALIES_SQL = f"""WITH {SECTIONS_CTE.strip()}
SELECT commander_oracle_id, card_name, recommendation_type, num_decks, potential_decks,
       CASE WHEN num_decks IS NULL OR potential_decks IS NULL THEN 'missing_count'
            WHEN potential_decks <= 0 THEN 'no_denominator'
            WHEN num_decks > potential_decks THEN 'rate_above_one' END AS issue
FROM recs
WHERE num_decks IS NULL OR potential_decks IS NULL OR potential_decks <= 0
   OR num_decks > potential_decks"""

# --- enrichment from the call log -----------------------------------------

CALL_OUTCOMES_CTE = """
calls AS (SELECT DISTINCT * EXCLUDE (requested_at, logged_at),
                 requested_at, logged_at FROM api_calls),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY card_name, method
                               ORDER BY attempt, requested_at, call_id) AS pos
  FROM calls
),
wins AS (
  SELECT card_name, method,
         min(pos) FILTER (WHERE http_status = 200 AND attempt <= 3) AS win_pos,
         max(attempt) AS max_attempt
  FROM ordered GROUP BY ALL
),
outcomes AS (
  SELECT w.card_name, w.method,
         CAST(coalesce(c.attempt, least(w.max_attempt, 3)) AS INTEGER) AS attempts_used,
         w.win_pos IS NOT NULL AS succeeded, c.body,
         coalesce((SELECT list(o.http_status ORDER BY o.pos) FROM ordered o
                   WHERE o.card_name = w.card_name AND o.method = w.method
                     AND (w.win_pos IS NULL OR o.pos < w.win_pos)), [])
           AS failed_statuses
  FROM wins w
  LEFT JOIN ordered c
    ON c.card_name = w.card_name AND c.method = w.method AND c.pos = w.win_pos
)"""

ENRICH_WITH_RETRY_SQL = f"WITH {CALL_OUTCOMES_CTE.strip()} SELECT * FROM outcomes"

FAILED_ENRICHMENTS_SQL = f"""WITH {CATALOG_CTE.strip()}, {CALL_OUTCOMES_CTE.strip()},
methods(method) AS (
  VALUES ('get_commander_data'), ('get_new_cards'), ('get_high_synergy_cards'),
         ('get_top_cards'), ('get_top_creatures'), ('get_top_instants'),
         ('get_top_sorceries'), ('get_top_enchantments'), ('get_top_artifacts'),
         ('get_top_mana_artifacts'), ('get_top_planeswalkers'), ('get_top_utility_lands'),
         ('get_top_lands')
),
names AS (SELECT DISTINCT name FROM catalog WHERE card_details.commander)
SELECT n.name AS card_name, m.method,
       CASE WHEN o.card_name IS NULL THEN 'not_called' ELSE 'exhausted' END AS reason,
       CAST(coalesce(o.attempts_used, 0) AS INTEGER) AS attempts
FROM names n CROSS JOIN methods m
LEFT JOIN outcomes o ON o.card_name = n.name AND o.method = m.method
WHERE o.card_name IS NULL OR NOT o.succeeded"""

ENRICH_ROWS_SQL = f"""WITH {CATALOG_CTE.strip()}, {CALL_OUTCOMES_CTE.strip()},
ok AS (SELECT card_name, method, body FROM outcomes WHERE succeeded)
SELECT k.oracle_id, k.scryfall_id, k.name, k.edhrec_rank,
       (SELECT body FROM ok WHERE card_name = k.name AND method = 'get_commander_data')
         AS commander_data,
       (SELECT body FROM ok WHERE card_name = k.name AND method = 'get_new_cards') AS new_cards,
       (SELECT body FROM ok WHERE card_name = k.name AND method = 'get_high_synergy_cards')
         AS high_synergy_cards,
       (SELECT body FROM ok WHERE card_name = k.name AND method = 'get_top_cards') AS top_cards,
       (SELECT body FROM ok WHERE card_name = k.name AND method = 'get_top_creatures')
         AS top_creatures,
       (SELECT body FROM ok WHERE card_name = k.name AND method = 'get_top_instants')
         AS top_instants,
       (SELECT body FROM ok WHERE card_name = k.name AND method = 'get_top_sorceries')
         AS top_sorceries,
       (SELECT body FROM ok WHERE card_name = k.name AND method = 'get_top_enchantments')
         AS top_enchantments,
       (SELECT body FROM ok WHERE card_name = k.name AND method = 'get_top_artifacts')
         AS top_artifacts,
       (SELECT body FROM ok WHERE card_name = k.name AND method = 'get_top_mana_artifacts')
         AS top_mana_artifacts,
       (SELECT body FROM ok WHERE card_name = k.name AND method = 'get_top_planeswalkers')
         AS top_planeswalkers,
       (SELECT body FROM ok WHERE card_name = k.name AND method = 'get_top_utility_lands')
         AS top_utility_lands,
       (SELECT body FROM ok WHERE card_name = k.name AND method = 'get_top_lands')
         AS top_lands
FROM catalog k WHERE k.card_details.commander"""

CALL_LOG_REPORT_SQL = """
WITH calls AS (SELECT DISTINCT * EXCLUDE (requested_at, logged_at),
                      requested_at, logged_at FROM api_calls),
per AS (
  SELECT method, count(*) AS attempts,
         count(*) FILTER (WHERE http_status <> 200) AS failed,
         count(DISTINCT card_name) FILTER (WHERE attempt > 1) AS retried_calls,
         count(DISTINCT card_name) FILTER (WHERE http_status = 200) AS answered
  FROM calls GROUP BY method
),
st AS (SELECT method, http_status, count(*) AS n FROM calls GROUP BY ALL),
maps AS (SELECT method, map_from_entries(list((http_status, n))) AS by_status
         FROM st GROUP BY method)
SELECT p.method, p.attempts, p.failed, p.retried_calls, p.answered, m.by_status
FROM per p JOIN maps m USING (method)"""

# --- questions about single cards -----------------------------------------

CARD_USAGE_SQL = f"""WITH mart AS ({CARD_RECOMMENDATIONS_SQL}),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY card_name
                               ORDER BY synergy_score DESC NULLS LAST, commander_oracle_id) AS place
  FROM mart WHERE card_name IS NOT NULL
)
SELECT card_name, count(*) AS commanders, CAST(sum(num_decks) AS BIGINT) AS decks,
       max(commander_oracle_id) FILTER (WHERE place = 1) AS best_commander_oracle_id,
       max(commander_name) FILTER (WHERE place = 1) AS best_commander_name,
       max(synergy_score) FILTER (WHERE place = 1) AS best_synergy_score
FROM placed GROUP BY card_name"""

SIMILAR_COMMANDERS_SQL = f"""WITH {SECTIONS_CTE.strip()},
sets AS (SELECT DISTINCT commander_oracle_id AS id, card_name FROM recs
         WHERE card_name IS NOT NULL AND commander_oracle_id IS NOT NULL),
sizes AS (SELECT id, count(*) AS n FROM sets GROUP BY id),
shared AS (SELECT a.id, b.id AS other, count(*) AS n FROM sets a JOIN sets b USING (card_name)
           WHERE a.id <> b.id GROUP BY ALL),
scored AS (SELECT s.id, s.other, s.n, s.n / (x.n + y.n - s.n) AS similarity
           FROM shared s JOIN sizes x ON x.id = s.id JOIN sizes y ON y.id = s.other),
placed AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, other) AS place
           FROM scored)
SELECT id AS commander_oracle_id, CAST(place AS INTEGER) AS position, other AS similar_oracle_id,
       n AS shared_cards, similarity
FROM placed WHERE place <= 10"""

SUGGEST_UNLISTED_CARDS_SQL = f"""WITH similar_ones AS ({SIMILAR_COMMANDERS_SQL}),
{SECTIONS_CTE.strip()},
sets AS (SELECT DISTINCT commander_oracle_id AS id, card_name FROM recs WHERE card_name IS NOT NULL),
cards AS (SELECT DISTINCT oracle_id, name, color_identity FROM bulk_cards
          WHERE legalities['commander'] = 'legal' AND list_contains(games, 'paper')
            AND color_identity IS NOT NULL),
wanted AS (SELECT o.commander_oracle_id AS id, s.card_name, count(*) AS supporters,
                  sum(o.similarity) AS score
           FROM similar_ones o JOIN sets s ON s.id = o.similar_oracle_id GROUP BY ALL),
allowed AS (SELECT oracle_id AS id, flatten(list(color_identity)) AS colours FROM cards GROUP BY oracle_id)
SELECT w.id AS commander_oracle_id, w.card_name, w.supporters, w.score
FROM wanted w JOIN allowed a ON a.id = w.id
WHERE NOT EXISTS (SELECT 1 FROM sets s WHERE s.id = w.id AND s.card_name = w.card_name)
  AND NOT EXISTS (SELECT 1 FROM commanders c WHERE c.oracle_id = w.id AND c.name = w.card_name)
  AND EXISTS (SELECT 1 FROM cards k WHERE k.name = w.card_name
              AND list_has_all(a.colours, k.color_identity))"""

_CARD_VALUES = """name, mana_cost, cmc, type_line, oracle_text, power, toughness, rarity, "set",
       set_name, released_at, edhrec_rank"""

SNAPSHOT_COMMANDERS_SQL = f"""WITH {CATALOG_CTE.strip()},
one AS (SELECT DISTINCT ON (oracle_id) oracle_id, {_CARD_VALUES} FROM commanders
        WHERE oracle_id IS NOT NULL ORDER BY oracle_id, scryfall_id NULLS LAST, _dlt_id),
two AS (SELECT DISTINCT ON (oracle_id) oracle_id, {_CARD_VALUES} FROM catalog
        WHERE oracle_id IS NOT NULL AND card_details.commander ORDER BY oracle_id, scryfall_id NULLS LAST),
kept AS (SELECT * FROM one INTERSECT SELECT * FROM two)
SELECT *, CAST(1 AS BIGINT) AS valid_from, CAST(NULL AS BIGINT) AS valid_to FROM kept
UNION ALL SELECT *, 1, 2 FROM (SELECT * FROM one EXCEPT SELECT * FROM kept)
UNION ALL SELECT *, 2, NULL FROM (SELECT * FROM two EXCEPT SELECT * FROM kept)"""
