WITH patterns AS (
    SELECT '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+' AS mail,
           '(\+[0-9]{1,3}[ -])?[0-9]{3}[ -][0-9]{3}[ -][0-9]{4}' AS phone
)
SELECT request_id, row_index,
       regexp_replace(regexp_replace(query, mail, '[email]', 'g'), phone, '[phone]', 'g') AS query,
       regexp_replace(regexp_replace(answer, mail, '[email]', 'g'), phone, '[phone]', 'g') AS answer,
       (len(regexp_extract_all(text, mail))
           + len(regexp_extract_all(regexp_replace(text, mail, '[email]', 'g'), phone)))::INT
           AS n_masked
FROM (SELECT *, concat(query, chr(10), answer) AS text FROM ${unpacked_exchanges}), patterns
