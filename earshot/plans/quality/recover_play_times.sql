WITH spelled AS (
    SELECT "timestamp", count(*) AS play_count, trim("timestamp", ' ') AS text,
           regexp_extract(
               text,
               '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,9}))?)?'
               || '(?:Z|([+-])((?:0\d|1[0-7]):[0-5]\d|18:00))?)?$',
               ['day', 'hours', 'minutes', 'seconds', 'fraction', 'sign', 'zone']
           ) AS iso
    FROM logs WHERE played_at IS NULL GROUP BY "timestamp"
),
tried AS (
    SELECT *,
           CASE WHEN iso.day >= '0001' THEN
               try_cast(iso.day AS DATE) + to_hours(('0' || iso.hours)::INT) + to_minutes(('0' || iso.minutes)::INT)
               + to_seconds(('0' || iso.seconds)::INT) + to_microseconds(rpad(iso.fraction, 6, '0')::INT)
               - to_minutes((iso.sign || '1')::INT * (60 * ('0' || iso.zone[1:2])::INT + ('0' || iso.zone[4:5])::INT))
           END AS from_iso,
           CASE WHEN regexp_full_match(text, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):\d\d') AND text[7:10] <> '0000'
                THEN try_strptime(text, '%d/%m/%Y %H:%M') END AS from_day_first,
           CASE WHEN regexp_full_match(text, '\d{13}') THEN epoch_ms(try_cast(text AS BIGINT)) END AS from_epoch
    FROM spelled
)
SELECT "timestamp",
       CASE WHEN "timestamp" IS NULL THEN 'missing'
            WHEN from_iso IS NOT NULL THEN 'iso'
            WHEN from_day_first IS NOT NULL THEN 'day_first'
            WHEN from_epoch IS NOT NULL THEN 'epoch_ms'
            ELSE 'unreadable' END AS form,
       coalesce(from_iso, from_day_first, from_epoch) AS played_at,
       play_count
FROM tried
