-- Cuts each line into one piece more than it may have edits, and compares the lines that hold one.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS position
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), firsts AS MATERIALIZED (
    SELECT line, length(line) AS chars, min((doc_id, position)) AS place
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY line
), pieces AS (
    SELECT place, chars, start, substr(line, start + 1, width) AS piece
    FROM (
        SELECT *, unnest(range(0, chars - width + 1, width)) AS start
        FROM (SELECT *, chars // (chars // 10 + 1) AS width FROM firsts WHERE chars >= 10)
    )
), substrings AS (
    SELECT place, chars, start, substr(line, start + 1, width) AS piece
    FROM (
        SELECT *, unnest(range(chars - width + 1)) AS start
        -- A piece has five to nine characters, and always nine in a line of 90 or more.
        FROM (SELECT *, unnest(range(if(chars < 100, 5, 9), 10)) AS width FROM firsts)
    )
), met AS MATERIALIZED (
    SELECT DISTINCT later.place, earlier.place AS earlier_place
    FROM pieces AS later JOIN substrings AS earlier USING (piece)
    WHERE earlier.place < later.place
      AND greatest(abs(later.chars - earlier.chars), abs(later.start - earlier.start))
          <= least(later.chars, earlier.chars) // 10
), candidates AS MATERIALIZED (
    SELECT later.line, earlier.line AS earlier_line, least(later.chars, earlier.chars) AS chars
    FROM met
    JOIN firsts AS later ON later.place = met.place
    JOIN firsts AS earlier ON earlier.place = met.earlier_place
), alike AS (
    SELECT line FROM (
        -- DuckDB measures distance in bytes, so each character of a pair gets one of its own.
        SELECT *, array_to_string(list_distinct(string_split(line || earlier_line, '')), '') AS used,
               array_to_string(list_transform(range(1, 128), lambda n: chr(n::INT)), '') AS bytes
        FROM candidates
    )
    WHERE levenshtein(translate(line, used, bytes), translate(earlier_line, used, bytes))
          <= chars // 10
), judged AS (
    SELECT doc_id, position, line,
           CASE WHEN place != (doc_id, position) THEN 'repeated'
                WHEN line IN (SELECT line FROM alike) THEN 'similar' END AS fate
    FROM lines LEFT JOIN firsts USING (line)
)
SELECT doc_id,
       if(text IS NULL, NULL,
          coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (fate IS NULL), '')) AS text,
       coalesce(list(position::INT ORDER BY position) FILTER (fate = 'repeated'), []) AS repeated_lines,
       coalesce(list(position::INT ORDER BY position) FILTER (fate = 'similar'), []) AS similar_lines,
       if(text != '', count(*), 0)::INT AS n_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.text
