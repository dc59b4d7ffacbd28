"""DuckDB SQL equivalents of the `network` operators."""

from trailmill.operators.proximity_sql import PAIRS_CTE

CONTACT_COUNTS = (
    f"WITH {PAIRS_CTE} SELECT user_id, count(*) AS n_contacts FROM links GROUP BY ALL"
)

CONTACT_COMPONENTS = f"""
    WITH RECURSIVE {PAIRS_CTE},
    reachable AS (
        SELECT id AS user_id, id AS other FROM (SELECT id FROM users UNION SELECT user_id FROM links)
        UNION
        SELECT reachable.user_id, contact FROM reachable JOIN links ON links.user_id = other
    )
    SELECT *, count(*) OVER (PARTITION BY component) AS component_size
    FROM (SELECT user_id, min(other) AS component FROM reachable GROUP BY ALL)
"""

CONTACT_RANK = f"""
    WITH RECURSIVE {PAIRS_CTE},
    degrees AS (SELECT user_id, count(*) AS n_contacts, count(*) OVER () AS n FROM links GROUP BY user_id),
    scores AS (
        SELECT 0 AS step, user_id, 1 / n AS score FROM degrees
        UNION ALL
        SELECT step + 1, contact, 0.15 / n + 0.85 * sum(score / n_contacts)
        FROM scores JOIN degrees USING (user_id) JOIN links USING (user_id)
        WHERE step < 20 GROUP BY step, contact, n
    )
    SELECT user_id, n_contacts, score FROM scores JOIN degrees USING (user_id) WHERE step = 20
"""

CONTACT_COMMUNITIES = f"""
    WITH RECURSIVE {PAIRS_CTE},
    ballots AS (SELECT * FROM links UNION SELECT user_id, user_id FROM links),
    votes AS (
        SELECT DISTINCT 0 AS step, user_id, user_id AS community FROM links
        UNION ALL
        SELECT step + 1, contact, first(community ORDER BY n DESC, community)
        FROM (
            SELECT step, contact, community, count(*) AS n
            FROM votes JOIN ballots USING (user_id) WHERE step < 10 GROUP BY ALL
        )
        GROUP BY step, contact
    )
    SELECT user_id, community, count(*) OVER (PARTITION BY community) AS community_size
    FROM votes WHERE step = 10
"""

CONTACT_CHAINS = f"""
    WITH RECURSIVE {PAIRS_CTE},
    busiest AS (SELECT user_id FROM links GROUP BY ALL ORDER BY count(*) DESC, user_id LIMIT 1),
    reached AS (
        SELECT user_id, user_id AS source_user, '-infinity'::TIMESTAMP AS since FROM busiest
        UNION
        SELECT user_b, source_user, min(later)
        FROM reached JOIN pairs ON user_a = user_id AND later > since GROUP BY ALL
    )
    SELECT user_id, source_user, min(since) AS reached_at
    FROM reached WHERE user_id != source_user GROUP BY ALL
"""
