-- Every distinct rendered conversation that no other starts with, for logs of up to 1024 turns without forged marks.
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS said FROM conversations
),
rendered AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(
               '<|im_start|>' || role || chr(10) || said || '<|im_end|>' || chr(10), ''
               ORDER BY turn NULLS LAST, role, sha256(said)
           ) AS text
    FROM turns
    GROUP BY conv_id
)
SELECT min(conv_id) AS conv_id, n_turns, count(*) AS copies, text
FROM rendered
GROUP BY n_turns, text
QUALIFY starts_with(lead(text) OVER (ORDER BY text), text) IS NOT TRUE
