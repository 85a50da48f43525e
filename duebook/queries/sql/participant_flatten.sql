WITH matches AS (
    SELECT file_id, unnest(json_extract(if(json_valid(body), body, NULL), '$.matches[*]')) AS found
    FROM landed_files
    WHERE feed = 'participant'
)
SELECT file_id,
       split_part(found ->> '$.participantID.value', ':', 2) AS abn,
       coalesce(found ->> '$.entities[0].name[0].name', '') AS entity_name,
       coalesce(found ->> '$.entities[0].name[0].language', '') AS language,
       coalesce(found ->> '$.entities[0].countryCode', '') AS country,
       coalesce(found ->> '$.entities[0].regDate', '') AS registered_on,
       coalesce(found ->> '$.entities[0].geoInfo', '') AS geo_info,
       coalesce(array_to_string([
           concat(i ->> 'scheme', ':', i ->> 'value')
           FOR i IN json_extract(found, '$.entities[0].identifiers[*]')
       ], '; '), '') AS identifiers,
       coalesce(array_to_string([
           coalesce(d ->> 'value', '') FOR d IN json_extract(found, '$.docTypes[*]')
       ], '; '), '') AS document_types
FROM matches
WHERE starts_with(found ->> '$.participantID.value', '0151:')
