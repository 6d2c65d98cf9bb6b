"""DuckDB reference queries for the entity resolution jobs."""

from lotledger.plans.record_sql import (
    ALL_RECORDS,
    MATCH_KEYS_SQL,
    TARGET,
    all_present,
    connected_components_ctes,
    words,
)
from lotledger.schema import HOUSE, MATCH_KEYS

CROSSWALK = f"""
SELECT record_source, source_artist_id, artfacts_artist_id, count(*) AS supporting_rows,
    (sum(count(*)) OVER provider_id)::BIGINT AS total_rows,
    count(*) OVER provider_id AS candidate_ids
FROM {ALL_RECORDS} WHERE {all_present("record_source", "source_artist_id", "artfacts_artist_id")}
GROUP BY record_source, source_artist_id, artfacts_artist_id
WINDOW provider_id AS (PARTITION BY record_source, source_artist_id)
QUALIFY row_number() OVER (provider_id ORDER BY count(*) DESC, artfacts_artist_id) = 1"""

ARTIST_GROUPS = f"""
WITH RECURSIVE filings AS MATERIALIZED (
    SELECT DISTINCT artfacts_artist_id AS node, record_source, source_artist_id
    FROM {ALL_RECORDS} WHERE regexp_full_match(artfacts_artist_id, '[0-9]+')),
links AS MATERIALIZED (
    SELECT DISTINCT one.node AS a, other.node AS b
    FROM filings one JOIN filings other USING (record_source, source_artist_id)
    WHERE {all_present("record_source", "source_artist_id")}),
{connected_components_ctes("filings", "links")}
SELECT node AS artfacts_artist_id, root AS group_id, count(*) OVER (PARTITION BY root) AS group_size
FROM roots"""

HOUSE_ALIASES = rf"""
WITH RECURSIVE named AS (SELECT *, {HOUSE} AS node FROM {ALL_RECORDS} WHERE {all_present(HOUSE)}),
uses AS (SELECT node, count(*) AS records FROM named GROUP BY node),
listed AS (
    FROM named
    WHERE {all_present(*MATCH_KEYS, "title", "converted_dimension")} AND regexp_matches(node, '\pL')),
links AS MATERIALIZED (
    SELECT DISTINCT one.node AS a, other.node AS b
    FROM listed one JOIN listed other USING ({MATCH_KEYS_SQL}, title, converted_dimension)),
{connected_components_ctes("uses", "links")}
SELECT node AS {HOUSE},
    first_value(node) OVER (PARTITION BY root ORDER BY records DESC, node) AS canonical_name,
    count(*) OVER (PARTITION BY root) AS group_size, records
FROM roots JOIN uses USING (node)"""

NESTED_HOUSE_NAMES = f"""
WITH houses AS MATERIALIZED (
    SELECT DISTINCT {HOUSE} AS house, {words(HOUSE)} AS words
    FROM {ALL_RECORDS} WHERE {all_present(HOUSE)})
SELECT part.house AS short_name, whole.house AS long_name,
    (len(whole.words) - len(part.words))::INT AS extra_words
FROM houses part JOIN houses whole ON list_has_all(whole.words, part.words)
WHERE len(part.words) > 0 AND extra_words > 0"""

SIMILAR_TITLES = f"""
WITH forms AS MATERIALIZED (
    SELECT artfacts_artist_id, array_to_string(words, ' ') AS form, len(words) AS size,
        unnest(words) AS word
    FROM (SELECT DISTINCT artfacts_artist_id, {words("title")} AS words
          FROM {TARGET} WHERE {all_present("artfacts_artist_id", "title")}))
SELECT artfacts_artist_id, a.form AS form_a, b.form AS form_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM forms a JOIN forms b USING (artfacts_artist_id, word) WHERE a.form < b.form
GROUP BY artfacts_artist_id, a.form, b.form, a.size, b.size HAVING similarity >= 0.75"""
