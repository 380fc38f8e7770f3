WITH parsed AS (
    SELECT line_no,
           regexp_replace(split_part(line, '=', 1), '^[\s'']+|[\s'']+$', '', 'g') AS code,
           regexp_replace(substr(line, strpos(line, '=') + 1), '^\s+|\s+$', '', 'g') AS after
    FROM label_lines
    WHERE line_no >= 303 AND line_no < 962 AND strpos(line, '=') > 0
), labelled AS (
    SELECT line_no, code,
           CASE WHEN starts_with(after, '''') THEN
               regexp_replace(replace(substr(after, 2, greatest(length(after) - strpos(reverse(after), '''') - 1, 0)), '''''', ''''), '^\s+|\s+$', '', 'g')
           ELSE after END AS label
    FROM parsed
), best AS (
    SELECT CAST(min(line_no) AS BIGINT) AS id, code, arg_max(label, line_no) AS label
    FROM labelled GROUP BY code
)
SELECT id, code,
       regexp_replace(split_part(label, ',', 1), '^\s+|\s+$', '', 'g') AS city,
       CASE WHEN strpos(label, ',') > 0
            THEN regexp_replace(split_part(label, ',', 2), '^\s+|\s+$', '', 'g') END AS state
FROM best
