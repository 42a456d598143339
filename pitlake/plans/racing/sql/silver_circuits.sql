-- uses: typed_circuits
SELECT circuit_id, circuit_ref, circuit_name, locality, country, lat, lng, alt,
  coalesce(lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180, false) AS valid_coordinates, source_file, ingested_at
FROM typed_circuits
WHERE circuit_id IS NOT NULL
