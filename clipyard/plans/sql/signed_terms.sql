-- Each occurrence of a weighted lexicon term in each distinct comment text.
-- uses: comment_versions
WITH lexicon AS (
    SELECT term, string_split(term, ' ') AS parts, coalesce(weight, 0)::BIGINT AS weight, negates
    FROM tone_lexicon
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY entry_id DESC) = 1
), texts AS (
    SELECT DISTINCT comment_text,
           regexp_split_to_array(regexp_replace(lower(comment_text), '&#39;|’', '''', 'g'),
                                 '[.,;:!?\n]|<br>') AS clauses
    FROM comment_versions
), clauses AS (
    SELECT comment_text, generate_subscripts(clauses, 1) AS clause,
           regexp_extract_all(unnest(clauses),
               '(?:[\pL\p{Nd}]\pM*)+(?:''(?:[\pL\p{Nd}]\pM*)+)*|\p{So}') AS words
    FROM texts
), places AS (
    SELECT *, generate_subscripts(words, 1) AS opens, unnest(words) AS word FROM clauses
), found AS (
    SELECT comment_text, clause, opens, opens + len(parts) AS closes, term, weight, negates
    FROM places JOIN lexicon ON word = parts[1]
    WHERE words[opens:opens + len(parts) - 1] = parts
), outermost AS (
    FROM found AS hit
    WHERE NOT EXISTS (
        FROM found AS other
        WHERE other.comment_text = hit.comment_text AND other.clause = hit.clause
          AND other.term <> hit.term AND other.opens <= hit.opens AND other.closes >= hit.closes)
), marked AS (
    SELECT *, NOT regexp_full_match(term, '\p{So}') AND EXISTS (
        FROM outermost AS other
        WHERE other.comment_text = hit.comment_text AND other.clause = hit.clause
          AND other.negates AND other.opens < hit.opens AND hit.opens < other.closes + 5) AS negated
    FROM outermost AS hit
)
SELECT comment_text, term, negated, if(negated, -weight, weight) AS weight
FROM marked
WHERE weight <> 0
