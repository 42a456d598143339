-- uses: typed_drivers
SELECT *, lead(valid_from) OVER (PARTITION BY driver_id ORDER BY valid_from) AS valid_to, valid_to IS NULL AS is_active
FROM (
  SELECT *
  FROM (
    SELECT driver_id, driver_ref, driver_number, driver_code, forename, surname, dob, nationality, url,
      ingested_at AS bronze_ingested_at, clock AS valid_from
    FROM typed_drivers
    JOIN (VALUES (TIMESTAMPTZ '2025-05-01 00:00:00+00', false), (TIMESTAMPTZ '2025-09-01 00:00:00+00', false),
      (TIMESTAMPTZ '2026-01-01 00:00:00+00', true)) merges(clock, sees_all) ON sees_all OR ingested_at < clock
    WHERE driver_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY driver_id, clock ORDER BY ingested_at DESC, driver_ref DESC,
      driver_number DESC, driver_code DESC, forename DESC, surname DESC, dob DESC, nationality DESC, url DESC) = 1
  )
  WINDOW merges AS (PARTITION BY driver_id ORDER BY valid_from)
  QUALIFY row_number() OVER merges = 1 OR driver_number IS DISTINCT FROM lag(driver_number) OVER merges
)
