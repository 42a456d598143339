-- uses: driver_history
SELECT driver_id, driver_code, forename, surname, concat_ws(' ', forename, surname) AS driver_name
FROM driver_history
WHERE valid_to IS NULL
