-- uses: typed_constructors
SELECT * EXCLUDE (raw_id) FROM typed_constructors WHERE constructor_id IS NOT NULL AND constructor_name IS NOT NULL
