WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS speaker, coalesce(text, '') AS said
    FROM conversations WHERE conv_id IS NOT NULL
), written AS (
    SELECT *, regexp_replace(said, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body,
           '<|im_start|>' || regexp_replace(speaker, '<(\|im_(start|end)\|>)', '< \1', 'g') || chr(10) || body || chr(10)
               AS piece
    FROM turns
), placed AS MATERIALIZED (
    SELECT *, sum(length(piece)) OVER so_far - 1 AS span_end, list([speaker, said]) OVER so_far AS history,
           row_number() OVER so_far = count(*) OVER (PARTITION BY conv_id) AS is_last
    FROM written
    WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, speaker, md5(said) ROWS UNBOUNDED PRECEDING)
), maximal AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies FROM placed GROUP BY history HAVING bool_and(is_last)
)
SELECT conv_id, count(*)::int AS n_turns, n_copies, string_agg(piece, '' ORDER BY span_end) AS text,
       coalesce(
           string_agg(concat(span_end - length(body), '-', span_end), ',' ORDER BY span_end)
               FILTER (speaker = 'assistant'),
           ''
       ) AS trained_spans
FROM placed JOIN maximal USING (conv_id)
GROUP BY conv_id, n_copies
