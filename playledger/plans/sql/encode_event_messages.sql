WITH characters AS (
    SELECT tsclient, tsserver,
           [array_to_string(
                [CASE WHEN c IN ('"', '\') THEN '\' || c
                      WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[unicode(c) - 7]
                      WHEN unicode(c) BETWEEN 0 AND 31 OR c IN ('<', '>', '&', chr(8232), chr(8233))
                          THEN printf('\u%04x', unicode(c))
                      ELSE c END
                 FOR c IN string_split(text, '')], '')
            FOR text IN [sessid, event, value]] AS texts
    FROM event_log
)
SELECT '{"tsclient":' || tsclient || ',"tsserver":' || tsserver || ',"sessid":"' || texts[1]
       || '","event":"' || texts[2] || '","value":"' || texts[3] || '"}' AS message
FROM characters
