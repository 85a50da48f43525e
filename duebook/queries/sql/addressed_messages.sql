-- Messages that name a legal entity, with their sender and event time in UTC and local time.
SELECT *,
       CASE WHEN contains(sender_value, ':') THEN split_part(sender_value, ':', 2)
            ELSE sender_value END AS sender_abn,
       coalesce(offset_date_time, created_date_time) AS event_utc,
       event_utc AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/ACT' AS event_local,
       created_date_time AT TIME ZONE 'UTC' AT TIME ZONE 'Australia/ACT' AS created_local,
       event_utc >= '2024-07-01' AND event_utc < '2025-07-01' AS in_utc_year,
       event_local >= '2024-07-01' AND event_local < '2025-07-01' AS in_local_year
FROM messages
WHERE legal_entity_id IS NOT NULL
